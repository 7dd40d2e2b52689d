import pytest


def test_words_keep_case_and_marks(spark):
    # Two invented lines.
    from eventlens.operators.tokens import tokenize
    from pyspark.sql import functions as F
    df = spark.createDataFrame([(1, "Rain, rain on the roof"), (2, "the rain sings. Rain, again")],
                               "msg_offset long, line string")
    counts = {r.word: r.n for r in tokenize(df, "line", " ", ["msg_offset"], token="word")
              .groupBy("word").agg(F.count("*").alias("n")).collect()}
    assert counts == {"Rain,": 2, "rain": 2, "the": 2, "on": 1, "roof": 1, "sings.": 1, "again": 1}
