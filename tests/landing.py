"""Cut a table into ordered slices landed as separate files, for stream replays."""

from __future__ import annotations

import os

import pyarrow.parquet as pq


def land_slices(table_path: str, order_col: str, folder: str, parts: int, fmt: str = "parquet",
                start_mtime: float = 1_700_000_000.0) -> list[str]:
    """Write ``parts`` files in ``order_col`` order; file i gets mtime start+i
    so a file stream takes them in order."""
    t = pq.read_table(table_path)
    t = t.sort_by(order_col)
    n = t.num_rows
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i in range(parts):
        chunk = t.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(folder, f"slice_{i:04d}.{'json' if fmt == 'json' else 'parquet'}")
        if fmt == "json":
            chunk.to_pandas().to_json(path, orient="records", lines=True)
        else:
            pq.write_table(chunk, path)
        os.utime(path, (start_mtime + i, start_mtime + i))
        paths.append(path)
    return paths
