import os

import pytest


def test_interval_bounds(spark):
    # Invented orders, each with one payment so many seconds after it.
    import datetime as dt

    from eventlens.operators.joins import interval_join
    noon = dt.datetime(2031, 5, 6, 12)
    gaps = {"early": -1, "at once": 0, "later": 1800, "at the end": 3600, "too late": 3601}
    o = spark.createDataFrame([(k, "pen", noon) for k in gaps], "order_no string, product string, order_time timestamp_ntz")
    p = spark.createDataFrame([(k, "coins", noon + dt.timedelta(seconds=s)) for k, s in gaps.items()] + [("none", "coins", noon)],
                              "order_no string, pay_type string, pay_time timestamp_ntz")
    got = interval_join(o, p, "order_no", "order_time", "pay_time", "0 seconds", "1 hour").collect()
    assert {r.order_no for r in got} == {"at once", "later", "at the end"}
