"""Secrets in texts: fixed patterns, and character Markov models for the rest.

Three patterns find assignments of credentials, cloud access keys and long
hexadecimal strings. Their values teach a first-order Markov model what random
strings look like; long words without digits teach another what ordinary
identifiers look like. Any other long run of key characters with both a digit and a
letter that the first model explains better, by the log-likelihood ratio, is reported as well. All of
it runs on built-in functions; the models shrink to one table of 128 x 128
numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGN_LEAST = 6
# A run of these characters that is too short holds no longer one, so the least length stands in the pattern.
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
RUN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
# How much likelier a run must be as a random string, in nats.
LEAST_RATIO = 10.0
CODES = 128
PLACEHOLDER = "[secret]"
SPAN = "struct<start: int, kind: int, end: int>"


def spans(text: Column, pattern: str, kind: int, group: int = 0, least: int = 0) -> Column:
    """The matches of ``pattern`` whose ``group`` has at least ``least`` characters, as
    an array of (start, kind, end) in code points, end exclusive."""
    lengths = lambda values: F.transform(values, lambda v: F.length(v))
    matches = lengths(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
    if group:
        sizes = lengths(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)))
        matches = F.zip_with(matches, sizes, lambda n, size: F.struct(n.alias("n"), (size >= least).alias("good")))
    else:
        matches = F.transform(matches, lambda n: F.struct(n.alias("n"), F.lit(True).alias("good")))
    steps = F.zip_with(matches, lengths(F.split(text, pattern, -1)),
                       lambda m, gap: F.struct(m["n"].alias("n"), m["good"].alias("good"), gap.alias("gap")))

    def step(done: Column, x: Column) -> Column:
        start = done["at"] + x["gap"]
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), (start + x["n"]).alias("end"))
        return F.struct((start + F.coalesce(x["n"], F.lit(0))).alias("at"),
                        F.when(F.coalesce(x["good"], F.lit(False)), F.concat(done["spans"], F.array(span)))
                        .otherwise(done["spans"]).alias("spans"))

    none = F.array().cast(f"array<{SPAN}>")
    found = F.aggregate(steps, F.struct(F.lit(0).alias("at"), none.alias("spans")), step)["spans"]
    return F.when(text.rlike(pattern), found).otherwise(none)


def base_spans(text: Column) -> Column:
    """The spans of the three fixed patterns, by start, then kind."""
    return F.array_sort(F.concat(spans(text, ASSIGN, 0, 2, ASSIGN_LEAST), spans(text, ACCESS, 1), spans(text, HEX, 2)))


def cut(text: Column, span: Column) -> Column:
    return F.substring(text, span["start"] + 1, span["end"] - span["start"])


def other_runs(text: Column, known: Column) -> Column:
    """Long runs of key characters that touch no known span."""
    return F.filter(spans(text, RUN, 3), lambda run: ~F.exists(
        known, lambda k: (k["start"] < run["end"]) & (run["start"] < k["end"])))


def pair_ratios(docs: DataFrame) -> list[float]:
    """The log ratio of each pair of ASCII characters under the two models.

    Counts cover every document. Both counts start at one half for each pair, so
    without any samples all ratios are zero and nothing is reported.
    """
    text = F.coalesce("text", F.lit(""))
    known = docs.select(text.alias("text"), base_spans(text).alias("known")).where(
        F.col("text").rlike(RUN) | (F.size("known") > 0))
    values = F.transform("known", lambda k: F.struct(
        F.regexp_extract(cut(F.col("text"), k), r"[A-Za-z0-9+/_=-]*$", 0).alias("run"), F.lit(True).alias("random")))
    names = F.transform(other_runs(F.col("text"), F.col("known")), lambda r: F.struct(
        cut(F.col("text"), r).alias("run"), F.lit(False).alias("random")))
    samples = (known.select(F.explode(F.concat(values, names)).alias("s")).select("s.*")
               .where("random or not run rlike '[0-9]'").where(F.length("run") > 1))
    code = lambda at: F.ascii(F.substring(F.col("run"), at, F.lit(1)))
    pairs = (samples.select("random", "run", F.explode(F.sequence(F.lit(1), F.length("run") - 1)).alias("at"))
             .select("random", code(F.col("at")).alias("a"), code(F.col("at") + 1).alias("b"))
             .groupBy("a", "b").agg(F.count_if("random").alias("random"), F.count_if(~F.col("random")).alias("plain")))
    counts = {(r["a"], r["b"]): (r["random"], r["plain"]) for r in pairs.collect()}  # at most 128 x 128 rows
    return _ratios(counts)


def _ratios(counts: dict[tuple[int, int], tuple[int, int]]) -> list[float]:
    from math import log

    if not any(r for r, _ in counts.values()) or not any(p for _, p in counts.values()):
        return [0.0] * CODES * CODES
    totals = [[0.5 * CODES] * CODES for _ in range(2)]
    for (a, _), pair in counts.items():
        for side, n in enumerate(pair):
            totals[side][a] += n
    share = lambda side, a, b: (counts.get((a, b), (0, 0))[side] + 0.5) / totals[side][a]
    return [log(share(0, a, b) / share(1, a, b)) for a in range(CODES) for b in range(CODES)]


def with_secrets(docs: DataFrame, base: str = "base_secrets", all_spans: str = "secrets") -> DataFrame:
    """Adds two arrays of spans: those of the fixed patterns, and all.

    A null text has none. Repeated rows are scanned alike.
    """
    ratios = pair_ratios(docs)
    table = F.split(F.lit(",".join(f"{r:.4f}" for r in ratios)), ",").cast("array<double>")
    text = F.coalesce("text", F.lit(""))

    def ratio(run: Column) -> Column:
        code = lambda at: F.ascii(F.substring(run, at, F.lit(1)))
        return F.aggregate(F.sequence(F.lit(1), F.length(run) - 1), F.lit(0.0), lambda total, at: total + F.element_at(
            table, code(at) * CODES + code(at + 1) + 1))

    def is_secret(run: Column) -> Column:
        value = cut(text, run)
        return value.rlike("[0-9]") & value.rlike("[A-Za-z]") & (ratio(value) >= LEAST_RATIO)

    found = docs.withColumn(base, base_spans(text))
    more = F.filter(other_runs(text, F.col(base)), is_secret) if any(ratios) else F.array().cast(f"array<{SPAN}>")
    return found.withColumn(all_spans, F.array_sort(F.concat(F.col(base), more)))


def without_spans(text: Column, found: Column) -> Column:
    """The text with each span replaced by a placeholder; overlapping spans become one."""
    def step(done: Column, s: Column) -> Column:
        fresh = F.concat(F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.lit(PLACEHOLDER))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"),
                        F.when(s["start"] >= done["at"], F.concat(done["text"], fresh)).otherwise(done["text"]).alias("text"))

    done = F.aggregate(found, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), step,
                       lambda d: F.concat(d["text"], F.substring(text, d["at"] + 1, F.length(text))))
    return F.when(F.size(found) > 0, done).otherwise(text)


def without_secrets(docs: DataFrame) -> DataFrame:
    """All documents, each secret replaced by a placeholder; ``n_chars``, where there is
    one, is set anew for changed texts."""
    found = with_secrets(docs, "_base", "_secrets")
    changed = F.size("_secrets") > 0
    columns = {"text": F.when(changed, without_spans(F.col("text"), F.col("_secrets"))).otherwise(F.col("text"))}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.when(changed, F.length(columns["text"]).cast("bigint")).otherwise(F.col("n_chars"))
    return found.withColumns(columns).select(*docs.columns)


def listed(found: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(found, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """The secrets of every document, counted by kind and listed."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    count = lambda kind: F.size(F.filter("base_secrets", lambda s: s["kind"] == kind)).cast("bigint")
    return with_secrets(docs).select(
        "doc_id", *(count(k).alias(f"n_{name}") for k, name in enumerate(KINDS[:3])),
        F.sha2(listed(F.col("base_secrets")), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
