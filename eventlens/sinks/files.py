"""File sinks: text lines and delimited text without header."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_text(df: DataFrame, column: str, path: str) -> None:
    """Write one column of strings as text files, lines unchanged."""
    df.select(column).write.mode("errorifexists").text(path)


def write_delimited(df: DataFrame, path: str, sep: str = "|", names: Sequence[str] | None = None) -> None:
    """Write rows as delimited text without header. Columns bind by position
    to ``names`` when given."""
    out = df.toDF(*names) if names else df
    (out.write.mode("errorifexists").option("header", "false").option("sep", sep)
     .option("quote", "\u0000").option("escapeQuotes", "false").option("emptyValue", "")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))
