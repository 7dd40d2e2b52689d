"""String functions with the JVM semantics the event jobs rely on.

All are built-in Column expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 4294967296
_TWO_31 = 2147483648
INT_MIN = -2147483648
INT_MAX = 2147483647


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(c, sep_regex: str) -> Column:
    """Split like the JVM's ``String.split(regex)`` with no limit.

    Trailing empty pieces are dropped, leading and inner ones kept. An empty
    string gives one empty piece; a string made only of separators gives none.
    NULL stays NULL.
    """
    c = _col(c)
    stripped = F.regexp_replace(c, f"(?:{sep_regex})+\\z", "")
    return (F.when(c == "", F.array(F.lit("")))
             .when(stripped == "", F.array().cast("array<string>"))
             .otherwise(F.split(stripped, sep_regex, -1)))


def utf16_length(c) -> Column:
    """Length in UTF-16 code units: a character outside the BMP counts 2."""
    return F.floor(F.octet_length(F.encode(_col(c), "UTF-16BE")) / 2).cast("int")


def java_string_hash(c) -> Column:
    """The JVM's 32-bit ``String.hashCode``: h = 31*h + unit over UTF-16 units."""
    c = _col(c)
    units = F.encode(c, "UTF-16BE")
    n = F.floor(F.octet_length(units) / 2).cast("int")

    def step(acc, i):
        unit = F.conv(F.hex(F.substring(units, i * 2 - 1, 2)), 16, 10).cast("long")
        return (acc * 31 + unit) % _TWO_32

    unsigned = F.when(n == 0, F.lit(0).cast("long")).otherwise(
        F.aggregate(F.sequence(F.lit(1), n), F.lit(0).cast("long"), step))
    return F.when(unsigned >= _TWO_31, unsigned - _TWO_32).otherwise(unsigned).cast("int")


def scaled_hash_code(c, factor: float = 1.2) -> Column:
    """``(hashCode(s) * factor)`` truncated toward zero and clamped to int."""
    scaled = java_string_hash(c).cast("double") * F.lit(float(factor))
    clamped = F.least(F.greatest(scaled, F.lit(float(INT_MIN))), F.lit(float(INT_MAX)))
    return clamped.cast("int")


def jvm_string_hash(s: str) -> int:
    """Python form of the JVM's ``String.hashCode`` over UTF-16 code units."""
    h = 0
    data = s.encode("utf-16-be", "surrogatepass")
    for i in range(0, len(data), 2):
        h = (31 * h + ((data[i] << 8) | data[i + 1])) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


def scaled_hash_udf(factor: float = 1.2):
    """Pandas UDF computing ``scaled_hash_code`` per Arrow batch, hashing each
    distinct value of a batch once."""
    from pyspark.sql import SparkSession

    from eventlens.session import ship_package
    active = SparkSession.getActiveSession()
    if active is not None:
        ship_package(active)

    @F.pandas_udf("int")
    def _hash(s: pd.Series) -> pd.Series:
        table = {}
        for u in s.dropna().unique():
            v = jvm_string_hash(u) * factor
            table[u] = int(max(min(v, float(INT_MAX)), float(INT_MIN)))
        return s.map(table).astype("Int32")

    return _hash


def scaled_hash_code_vectorized(c, factor: float = 1.2) -> Column:
    """Same values as ``scaled_hash_code``, computed per Arrow batch in pandas.

    The column expression folds over characters with an interpreted lambda;
    ids repeat heavily, so hashing each distinct value of a batch once is
    much cheaper."""
    return scaled_hash_udf(factor)(_col(c))


def bigint_or_null(c) -> Column:
    """Text of an optional '-' and digits as BIGINT; anything else NULL."""
    c = _col(c)
    return F.when(c.rlike(r"^-?[0-9]+\z"), c.try_cast("long"))


def int_or_null_trimmed(c) -> Column:
    """Text of spaces, optional sign and digits as INT within range; else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(r"^[+-]?[0-9]+\z"), t.try_cast("int"))
