import pytest
from pyspark.sql import functions as F

from cellscope.functions.geo import distance_label, haversine_m
from cellscope.functions.load import is_high_load


def test_haversine_known_distances(spark):
    df = spark.createDataFrame([(114.0, 30.5 + d) for d in (0.001, 0.0026, 0.0027)], "lng double, lat double")
    out = [r.d for r in df.select(F.round(haversine_m(F.lit(114.0), F.lit(30.5), "lng", "lat"), 2).alias("d")).collect()]
    assert out == [pytest.approx(111.20, abs=0.01), pytest.approx(289.12, abs=0.01), pytest.approx(300.24, abs=0.01)]


def test_distance_label_half_up(spark):
    df = spark.createDataFrame([(143.35,), (0.0,), (299.96,), (12.04,)], "d double")
    assert [r.t for r in df.select(distance_label("d").alias("t")).collect()] == \
        ["143.4米", "0.0米", "300.0米", "12.0米"]


def test_high_load_thresholds(spark):
    rows = [(21.0, 81.0, 8.0), (20.0, 81.0, 8.0), (21.0, 80.0, 8.0), (21.0, 81.0, 7.0),
            (None, 81.0, 8.0), (float("nan"), 81.0, 8.0)]
    df = spark.createDataFrame(rows, "pdcp_up_flow double, pdcp_down_flow double, prb_percent double")
    assert [r.h for r in df.select(is_high_load().alias("h")).collect()] == [True] + [False] * 5
