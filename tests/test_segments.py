"""Customer segments on a small made-up shop, and shuffled copies of vectors against plain Python."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest

from kstable.plans.segments import order_habits, segment_customers

ORDERS = "o_orderkey long, o_custkey long, o_totalprice double, o_orderdate timestamp"
DAY = dt.datetime(2024, 3, 1)


def _shop(spark):
    """30 frequent customers, 30 who left long ago, one without orders; and orders that don't count."""
    orders = []
    for customer in range(60):
        often = customer < 30
        for i in range(12 + customer % 3 if often else 2):
            days = i + customer % 5 if often else 700 + 10 * i + customer % 7
            orders.append((customer, 100.0 + customer % 4, DAY - dt.timedelta(days=days)))
    orders += [(0, None, DAY), (0, float("nan"), DAY), (0, float("inf"), DAY), (0, 5.0, None)]
    orders += [(999, 5.0, DAY + dt.timedelta(days=90)), (None, 5.0, DAY)]
    customers = spark.createDataFrame([(i,) for i in range(61)], "c_custkey long")
    return customers, spark.createDataFrame([(i, *o) for i, o in enumerate(orders)], ORDERS)


def test_habits_leave_out_orders_that_do_not_count(spark):
    got = {r.id: r for r in order_habits(*_shop(spark)).collect()}
    assert len(got) == 60
    assert (got[0].n_orders, got[0].spent, got[0].days_idle) == (12, 1200.0, 0.0)
    assert (got[31].n_orders, got[31].spent, got[31].days_idle) == (2, 206.0, 703.0)


def test_two_kinds_of_customers_are_found(spark, tmp_out):
    found = segment_customers(*_shop(spark), ks=(2, 3), n_resamples=6, tolerance=0.02)
    chosen = found.profiles.where("chosen").collect()
    assert [r.k for r in chosen] == [2, 2] and [r.size for r in chosen] == [30, 30]
    assert all(r.ambiguity == 0 for r in chosen)
    assert found.profiles.where("k = 3").agg({"size": "sum"}).first()[0] == 60
    segment = {r.customer: r.segment for r in spark.read.parquet(found.write(tmp_out)["members"]).collect()}
    assert len(segment) == 60 and len({segment[i] for i in range(30)}) == 1 and segment[0] != segment[30]


def test_a_sample_below_the_largest_k_is_refused(spark):
    with pytest.raises(ValueError, match="smaller than the largest K"):
        segment_customers(*_shop(spark), sample_size=4)


def _two_lumps(spark):
    rows = [(3 * i, [10.0 * (i % 2) + i / 100, 10.0 * (i % 2) - i / 90]) for i in range(40)]
    return rows, spark.createDataFrame(rows + [(1, None), (2, []), (4, [1.0, None]), (5, [1.0])], "id long, vec array<double>")
