import os

import pytest

from eventlens.plans import orders


def _count(spark, path):
    return spark.read.parquet(path).count()


def test_order_writers(spark, sf001, workdir):
    orders.write_pay_outcomes(spark, sf001, os.path.join(workdir, "alerts"))
    out = orders.order_pay_outcomes(spark, sf001)
    assert _count(spark, os.path.join(workdir, "alerts", "success")) == out.where("outcome = 'success'").count()
    assert _count(spark, os.path.join(workdir, "alerts", "timeout")) == out.where("outcome = 'timeout'").count()

    orders.write_validated_order_events(spark, sf001, os.path.join(workdir, "valid"))
    total = spark.read.parquet(os.path.join(sf001, "order_events.parquet")).count()
    clean = _count(spark, os.path.join(workdir, "valid", "clean"))
    rejected = _count(spark, os.path.join(workdir, "valid", "quarantine"))
    assert clean + rejected == total and rejected == orders.order_events_validation(spark, sf001).count()

    orders.write_deduplicated_order_events(spark, sf001, os.path.join(workdir, "dedup"))
    assert _count(spark, os.path.join(workdir, "dedup")) == orders.order_events_dedup(spark, sf001).count()


def test_writers_refuse_existing_output(spark, sf001, workdir):
    target = os.path.join(workdir, "dedup")
    orders.write_deduplicated_order_events(spark, sf001, target)
    with pytest.raises(Exception):
        orders.write_deduplicated_order_events(spark, sf001, target)
