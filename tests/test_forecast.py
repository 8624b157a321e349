"""The forecast of highly loaded cells against what happened."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cellscope.functions.load import is_high_load
from cellscope.plans import forecast, inputs

LAST = dt.date(2018, 7, 24)


@pytest.mark.parametrize("last", [LAST, dt.date(2018, 7, 20)])
def test_better_than_each_cells_own_share(spark, data_root, last):
    load = inputs.cell_load_daily(spark, f"{data_root}/sf0.1")
    found = {(r.enbid, r.cellid, r.stat_date): r.p_high for r in forecast.forecast(load, last).collect()}
    days = load.groupBy("enbid", "cellid", "stat_date").agg(F.max(is_high_load()).alias("high")).collect()
    past = {}
    for r in days:
        if r.stat_date <= last:
            past.setdefault((r.enbid, r.cellid), []).append(r.high)
    assert set(found) == {(*k, last + dt.timedelta(d)) for k in past for d in range(1, 8)}
    assert all(0 <= p <= 1 for p in found.values())
    later = [(found[r.enbid, r.cellid, r.stat_date], past[r.enbid, r.cellid], r.high) for r in days if (r.enbid, r.cellid, r.stat_date) in found]
    error = sum((p - y) ** 2 for p, _, y in later)
    assert error < 0.85 * sum((sum(own) / len(own) - y) ** 2 for _, own, y in later)


def test_repeated_and_later_rows_change_nothing(spark, small_dir):
    load = inputs.cell_load_daily(spark, small_dir)
    want = sorted(map(tuple, forecast.forecast(load, LAST).collect()))
    early = load.filter(F.col("stat_date") <= F.lit(LAST))
    assert want and sorted(map(tuple, forecast.forecast(early.union(early), LAST).collect())) == want
    assert forecast.forecast(load.limit(0), LAST).count() == 0
