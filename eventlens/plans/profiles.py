"""Profile update jobs over ``profile_messages``: conforming records to a
typed schema, upserting them by user id, and the name hash of a key-value
store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.operators.changes import partial_upsert
from eventlens.session import scratch_path
from eventlens.sources.messages import decode_profiles
from eventlens.sources.tables import read_table, stream_table
from eventlens.streaming.common import schema_of
from eventlens.streaming.merge import KeyedMergeStream

NAME_HASH = "user_names"


def decoded_profiles(spark: SparkSession, tables: str) -> DataFrame:
    return decode_profiles(read_table(spark, tables, "profile_messages"))


def profile_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Records that are not JSON objects."""
    return decoded_profiles(spark, tables).where("malformed").select("msg_offset", "record")


def profile_conformed(spark: SparkSession, tables: str) -> DataFrame:
    """Every well-formed record as (userid, name, age, age_bad)."""
    d = decoded_profiles(spark, tables).where(~F.col("malformed"))
    return d.select("msg_offset", "userid", "name", "age", "age_bad")


def profile_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """The user table after applying the records in offset order: NULL or bad
    values keep the stored value."""
    d = profile_conformed(spark, tables).where(F.col("userid").isNotNull())
    out = partial_upsert(d, "userid", "msg_offset", ["name", "age"])
    return out.select("userid", "name", "age", F.col("last_msg_offset").alias("last_offset"))


def profile_name_hash(spark: SparkSession, tables: str) -> DataFrame:
    """Hash fields of the name hash: userid -> last non-NULL name."""
    d = profile_conformed(spark, tables).where(F.col("userid").isNotNull() & F.col("name").isNotNull())
    return (d.groupBy("userid").agg(F.max_by(F.struct("name", "msg_offset"), "msg_offset").alias("_w"))
            .select(F.col("userid").alias("field"), F.col("_w.name").alias("value"),
                    F.col("_w.msg_offset").alias("msg_offset")))


# DuckDB statements stating the same results, used by the tests.
CONFORMED_SQL = r"""
WITH w AS (SELECT * FROM profile_messages WHERE json_valid(record) AND json_type(record) = 'OBJECT'),
d AS (
  SELECT msg_offset,
         CASE WHEN json_type(record, '$.userid') = 'VARCHAR' THEN record->>'$.userid' END AS userid,
         CASE WHEN json_type(record, '$.name') = 'VARCHAR' THEN record->>'$.name' END AS name,
         json_type(record, '$.age') AS age_type,
         CASE WHEN json_type(record, '$.age') <> 'NULL' THEN record->>'$.age' END AS age_text
  FROM w),
a AS (
  SELECT *, CASE
      WHEN age_type IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(age_text AS INTEGER)
      WHEN age_type = 'VARCHAR' AND regexp_full_match(trim(age_text, ' '), '[+-]?[0-9]+')
        THEN TRY_CAST(trim(age_text, ' ') AS INTEGER) END AS age
  FROM d)
SELECT msg_offset, userid, name, age, (age_text IS NOT NULL AND age IS NULL) AS age_bad FROM a
"""

UPSERT_SQL = f"""
SELECT userid, arg_max(name, msg_offset) FILTER (WHERE name IS NOT NULL) AS name,
       arg_max(age, msg_offset) FILTER (WHERE age IS NOT NULL) AS age, max(msg_offset) AS last_offset
FROM ({CONFORMED_SQL}) WHERE userid IS NOT NULL GROUP BY userid
"""

NAME_HASH_SQL = f"""
SELECT userid AS field, arg_max(name, msg_offset) AS value, max(msg_offset) AS msg_offset
FROM ({CONFORMED_SQL}) WHERE userid IS NOT NULL AND name IS NOT NULL GROUP BY userid
"""


def write_profile_names(spark: SparkSession, tables: str, client_factory, hash_name: str = NAME_HASH) -> None:
    """HSET every user's last name into the named hash of the key-value store."""
    from eventlens.sinks.kv import write_hash
    write_hash(profile_name_hash(spark, tables), hash_name, "field", "value", client_factory)


USER_SCHEMA = schema_of(
    "userid string, name string, name_offset bigint, age int, age_offset bigint, last_offset bigint")
QUARANTINE_SCHEMA = T.StructType([T.StructField("msg_offset", T.LongType()),
                                  T.StructField("record", T.StringType())])


def profile_updates(records: DataFrame) -> DataFrame:
    d = decode_profiles(records).where(~F.col("malformed") & F.col("userid").isNotNull())
    return d.select("userid", "name", "age", "msg_offset")


def merge_profile_updates(current: DataFrame, updates: DataFrame) -> DataFrame:
    """The user table after upserting ``updates``: stored rows take part as updates at their last offset.

    Name and age keep the offset that set them, so that an older record that comes late changes neither."""
    stored = current.select("userid", "name", "age", "name_offset", "age_offset", "last_offset")
    new = updates.select("userid", "name", "age", F.col("msg_offset").alias("name_offset"),
                         F.col("msg_offset").alias("age_offset"), F.col("msg_offset").alias("last_offset"))

    def last(field: str):
        at = F.when(F.col(field).isNotNull(), F.col(f"{field}_offset"))
        return F.max_by(field, at).alias(field), F.max(at).alias(f"{field}_offset")

    return new.unionByName(stored).groupBy("userid").agg(*last("name"), *last("age"), F.max("last_offset").alias("last_offset"))


def malformed_profiles(records: DataFrame) -> DataFrame:
    return decode_profiles(records).where("malformed").select("msg_offset", "record")


def profile_job(spark: SparkSession, root: str) -> KeyedMergeStream:
    return KeyedMergeStream(spark, root, USER_SCHEMA, ["userid"], profile_updates, merge_profile_updates,
                            malformed_profiles, QUARANTINE_SCHEMA)


def profile_upsert_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Profile records upserted batch by batch into the user table, restart-safe."""
    root = scratch_path(spark, "profile-upsert")
    table = profile_job(spark, root).run(stream_table(spark, tables, "profile_messages"), f"{root}/checkpoint")
    return table.drop("name_offset", "age_offset")
