"""A stand-in key-value client for tests, made up for the test: it keeps
each key in its own file under a folder, so writes from executor processes
are visible to the test."""

from __future__ import annotations

import os


class FolderClient:
    def __init__(self, root: str):
        self.root = root

    def _path(self, *parts: str) -> str:
        path = os.path.join(self.root, *[p.encode("utf-8").hex() or "empty" for p in parts])
        os.makedirs(os.path.dirname(path), exist_ok=True)
        return path

    def set_many(self, pairs):
        for k, v in pairs:
            with open(self._path("strings", k), "w", encoding="utf-8") as f:
                f.write("" if v is None else v)

    def hset_many(self, name, pairs):
        for k, v in pairs:
            with open(self._path("hash", name, k), "w", encoding="utf-8") as f:
                f.write("" if v is None else v)

    def close(self):
        pass


def read_all(root: str, *prefix: str) -> dict[str, str]:
    folder = os.path.join(root, *[p.encode("utf-8").hex() for p in prefix])
    out = {}
    for name in os.listdir(folder):
        with open(os.path.join(folder, name), encoding="utf-8") as f:
            out["" if name == "empty" else bytes.fromhex(name).decode("utf-8")] = f.read()
    return out
