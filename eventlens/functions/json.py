"""JSON record functions: record to JSON text, JSON object to map, lookup."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def record_to_json(*cols: str) -> Column:
    """The named columns as one JSON object text."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]))


def json_to_map(c) -> Column:
    """A JSON object as ``map<string,string>`` (nested values as JSON text);
    NULL for text that is not an object."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.json_object_keys(c).isNotNull(), F.from_json(c, "map<string,string>"))


def map_get(m, key: str) -> Column:
    """Value for ``key``, NULL when absent."""
    m = F.col(m) if isinstance(m, str) else m
    return F.try_element_at(m, F.lit(key))
