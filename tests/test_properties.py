"""Operators against small row-at-a-time models on generated inputs, with
tiny buckets so that every scan crosses bucket boundaries."""

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventlens.operators.aggregates import running_top2
from eventlens.operators.joins import asof_join
from eventlens.operators.patterns import sequence_outcomes
from eventlens.operators.scan import Running, global_running, running_aggregates
from eventlens.operators.timers import debounced_count, inactivity_count

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

rows_strategy = st.lists(st.tuples(st.sampled_from(["a", "b", "hot"]), st.integers(0, 40),
                                   st.one_of(st.none(), st.integers(-5, 5))), min_size=1, max_size=40)


def _with_seq(rows):
    return [(i, k, t, v) for i, (k, t, v) in enumerate(rows)]


@SETTINGS
@given(rows_strategy)
def test_running_aggregates_model(spark, rows):
    data = _with_seq(rows)
    df = spark.createDataFrame(data, "seq long, k string, t long, v long")
    out = running_aggregates(df, ["k"], ["t", "seq"], F.floor(F.col("t") / 7), [
        Running("n", "count"), Running("s", "sum", "v"), Running("mx", "max", "v", current=False),
        Running("last_v", "last", "v"), Running("nx", "next", F.struct(F.col("seq").alias("q"))),
        Running("total", "count", whole_key=True)])
    got = {r.seq: (r.n, r.s, r.mx, r.last_v, r.nx.q if r.nx else None, r.total) for r in out.collect()}
    by_key = defaultdict(list)
    for r in data:
        by_key[r[1]].append(r)
    for k, rs in by_key.items():
        rs.sort(key=lambda r: (r[2], r[0]))
        for i, r in enumerate(rs):
            prefix = rs[: i + 1]
            vals = [x[3] for x in prefix if x[3] is not None]
            before = [x[3] for x in rs[:i] if x[3] is not None]
            want = (i + 1, sum(vals), max(before) if before else None, vals[-1] if vals else None,
                    rs[i + 1][0] if i + 1 < len(rs) else None, len(rs))
            assert got[r[0]] == want, (r, got[r[0]], want)


@SETTINGS
@given(st.lists(st.integers(-20, 20), min_size=1, max_size=60))
def test_global_running_model(spark, values):
    df = spark.createDataFrame(list(enumerate(values)), "seq long, v long")
    out = global_running(df, "seq", [Running("mb", "max", "v", current=False)], max_buckets=4)
    got = {r.seq: r.mb for r in out.collect()}
    for i in range(len(values)):
        assert got[i] == (max(values[:i]) if i else None)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["x", "hot"]), st.integers(0, 30), st.integers(0, 9)),
                min_size=1, max_size=40))
def test_running_top2_model(spark, rows):
    df = spark.createDataFrame([(k, t, float(v)) for k, t, v in rows], "k string, t long, v double")
    out = running_top2(df, ["k"], ["t", "v"], "v", F.floor(F.col("t") / 5), pad=-1.0).collect()
    got = defaultdict(set)
    for r in out:
        got[r.k].add((r._k, r.top1, r.top2))
    for k in {r[0] for r in rows}:
        seq = sorted([(t, float(v)) for kk, t, v in rows if kk == k])
        want = set()
        for i in range(len(seq)):
            vals = sorted((v for _, v in seq[: i + 1]), reverse=True)
            want.add((i + 1, vals[0], vals[1] if len(vals) > 1 else -1.0))
        assert got[k] == want


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 3), st.integers(0, 30), st.one_of(st.none(), st.sampled_from(["p", "q"]))),
                min_size=0, max_size=12),
       st.lists(st.tuples(st.one_of(st.none(), st.integers(1, 3)), st.integers(0, 40)), min_size=1, max_size=20))
def test_asof_join_model(spark, versions, facts):
    vdf = spark.createDataFrame([(i, k, t, n) for i, (k, t, n) in enumerate(versions)],
                                "seq long, k int, t long, name string")
    fdf = spark.createDataFrame([(i, k, t) for i, (k, t) in enumerate(facts)], "id long, k int, t long")
    for how in ("inner", "left"):
        out = asof_join(fdf, vdf, "k", "t", "t", "seq", ["name"], how=how, bucket_size=6)
        got = sorted((r.id, r.name) for r in out.collect())
        want = []
        for i, (k, t) in enumerate(facts):
            cands = [(vt, s, n) for s, (vk, vt, n) in enumerate(versions) if k is not None and vk == k and vt <= t]
            if cands:
                want.append((i, max(cands)[2]))
            elif how == "left":
                want.append((i, None))
        assert got == sorted(want, key=lambda x: (x[0], x[1] or "")), how


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 2), st.integers(0, 60),
                          st.sampled_from(["create", "pay", "cancel", None, "Pay"])), min_size=1, max_size=25))
def test_sequence_model(spark, rows):
    data = [(i, o, s, t) for i, (o, t, s) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, o int, s string, t long")
    out = sequence_outcomes(df, "o", "t", "seq", "s", "create", "pay", within_ms=10)
    got = sorted((r.seq, r.outcome) for r in out.collect())
    want = []
    for o in {r[1] for r in data}:
        rs = sorted([r for r in data if r[1] == o], key=lambda r: (r[3], r[0]))
        for i, r in enumerate(rs):
            if r[2] != "create":
                continue
            nx = rs[i + 1] if i + 1 < len(rs) else None
            if nx is None or nx[3] >= r[3] + 10:
                want.append((r[0], "timeout"))
            elif nx[2] == "pay":
                want.append((r[0], "success"))
    assert got == sorted(want)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["k", "hot"]), st.integers(0, 100)), min_size=1, max_size=30))
def test_timers_model(spark, rows):
    df = spark.createDataFrame(rows, "k string, t long")
    inact = {(r.k, r.emit_ms, r.row_count) for r in inactivity_count(df, "k", "t", 20, bucket_ms=9).collect()}
    deb = {(r.k, r.timer_ms, r.row_count) for r in debounced_count(df, "k", "t", 10, 5, bucket_ms=9).collect()}
    want_i, want_d = set(), set()
    for k in {r[0] for r in rows}:
        ts = sorted(t for kk, t in rows if kk == k)
        for t in sorted(set(ts)):
            if not any(t < u <= t + 20 for u in ts):
                want_i.add((k, t + 20, sum(1 for u in ts if u <= t)))
            timer = t + 10
            upto = [u for u in ts if u <= timer]
            if timer >= max(upto) + 5:
                want_d.add((k, timer, len(upto)))
    assert inact == want_i
    assert deb == want_d
