"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame, which is
stored and read again as the next stage's documents. All but the last return the
columns of ``documents``:

1. quality: documents that fail the quality rules go;
2. lines: lines that repeat earlier ones go, but for those that a copy of a whole document shares with it;
3. near_copies: one document of each near-duplicate class stays;
4. secrets: secrets are replaced by a placeholder;
5. packing: the rest is tokenized and packed into sequences of 4,096 tokens; each piece
   carries its token ids, from which ``packing.sequences`` builds the sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.llm import line_copies, near_copies, packing, quality, secret_scan
from eventlens.llm.word_ids import tokenizer_path
from eventlens.session import scratch_path

# Texts that a Python worker gets at once. Stages follow each other in the same workers, whose
# memory stays at the size of the largest batch.
BATCH_TEXTS = 500


def bound_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_TEXTS)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    bound_batches(spark)
    return quality.good_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    bound_batches(spark)
    return line_copies.without_repeated_lines(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    bound_batches(spark)
    return near_copies.without_near_copies(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return secret_scan.without_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    bound_batches(spark)
    with open(tokenizer_path(), encoding="utf-8") as file:
        return packing.packed(docs, file.read(), with_ids=True)


STAGES = [
    ("quality", keep_good),
    ("lines", drop_repeated_lines),
    ("near_copies", drop_near_copies),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` of a folder of tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, f"stage-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
