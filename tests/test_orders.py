import pytest

from eventlens.plans import orders
from tests.oracle import assert_same

CASES = [
    (orders.order_pay_outcomes, orders.PAY_OUTCOMES_SQL),
    (orders.order_outcomes_hourly, orders.OUTCOMES_HOURLY_SQL),
    (orders.order_pay_delay_hourly, orders.PAY_DELAY_HOURLY_SQL),
    (orders.order_event_time_disorder, orders.EVENT_TIME_DISORDER_SQL),
    (orders.order_pay_outcomes_ascending, orders.ASCENDING_PAY_OUTCOMES_SQL),
    (orders.order_events_validation, orders.VALIDATION_SQL),
    (orders.order_events_dedup, orders.DEDUP_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, query, sql):
    assert assert_same(query(spark, sf001), sql, sf001) > 0


@pytest.mark.parametrize("query,sql", CASES[:2], ids=[c[0].__name__ for c in CASES[:2]])
def test_matches_sql_odd(spark, odd, query, sql):
    assert_same(query(spark, odd), sql, odd)


def order_rows(spark, timelines):
    """One order for each timeline of (kind, second) steps; events are numbered as they are listed."""
    rows = [(order, kind, second * 1000) for order, steps in timelines.items() for kind, second in steps]
    return spark.createDataFrame([(n, order, kind, n, ms) for n, (order, kind, ms) in enumerate(rows)],
                                 "seq long, order_id long, status string, event_id long, ts_ms long")


def test_pay_within_ten_seconds(spark):
    # Invented timelines: paid at once, just in time, at the deadline, never; two that another event ends.
    from eventlens.plans.orders import pay_outcomes
    events = order_rows(spark, {
        70: [("create", 0), ("pay", 0)], 71: [("create", 5), ("pay", 14)], 72: [("create", 5), ("pay", 15)],
        73: [("create", 90)], 74: [("create", 20), ("cancel", 22), ("pay", 24)],
        75: [("create", 40), ("create", 44), ("pay", 47)], 76: [("pay", 3)]})
    got = {}
    for r in pay_outcomes(events).collect():
        got.setdefault(r.order_id, []).append(r.outcome)
    assert {k: sorted(v) for k, v in got.items()} == {
        70: ["success"], 71: ["success"], 72: ["timeout"], 73: ["timeout"], 75: ["success"]}


def test_sequence_follows_event_time_not_arrival(spark):
    # Invented arrivals: the pay of order 1 comes in before its create, that of order 2 between two creates.
    from eventlens.operators.patterns import sequence_outcomes
    events = order_rows(spark, {1: [("pay", 33), ("create", 31)], 2: [("create", 62), ("pay", 60), ("create", 50)]})
    out = sequence_outcomes(events, "order_id", "ts_ms", "seq", "status", "create", "pay", 11_000)
    assert {r.event_id: r.outcome for r in out.collect()} == {1: "success", 2: "timeout", 4: "success"}
