import datetime as dt
from cellscope.plans import history, runs

HIST = ("row_index bigint, city string, enbid int, cellid int, cellname string, freq_id int, lng double, "
        "lat double, scene string, indoor string, result string, n_cell string, finish_time timestamp_ntz")


def hist(spark, rows):
    full = [(i, c, e, ce, n, f, 0.0, 0.0, s, ind, None, "[]", t)
            for i, (c, e, ce, n, f, s, ind, t) in enumerate(rows)]
    return spark.createDataFrame(full, HIST)


def test_period_bounds_are_exclusive(spark):
    t0, t1 = dt.datetime(2018, 8, 1), dt.datetime(2018, 8, 15)
    df = hist(spark, [("A", 1, 1, "n", 1, "市区", "否", t0), ("A", 1, 1, "n", 1, "市区", "否", t1),
                      ("A", 1, 1, "n", 1, "市区", "否", dt.datetime(2018, 8, 2))])
    assert df.filter(history.in_period(t0, t1)).count() == 1


def test_scope_union_and_empty_selection(spark):
    t = dt.datetime(2018, 8, 2)
    df = hist(spark, [("A", 1, 1, "n", 1, "市区", "否", t), ("B", 2, 3, "n", 1, "市区", "否", t),
                      ("B", 2, 4, "n", 1, "市区", "否", t), (None, 2, 3, "n", 1, "市区", "否", t)])
    assert df.filter(history.in_scope([("city", "A"), ("cell", "2_3")])).count() == 3
    assert df.filter(history.in_scope([])).count() == 0
    assert df.filter(history.in_scope([("province", "x")])).count() == 3


def test_facets_exact_and_all(spark):
    t = dt.datetime(2018, 8, 2)
    df = hist(spark, [("A", 1, 1, "n", 5, "市区", "否", t), ("A", 1, 1, "n", 5, "市区 ", "否", t),
                      ("A", 1, 1, "n", None, "市区", "否", t)])
    assert df.filter(history.match_facets({"scene": "市区", "freq_id": "全部"})).count() == 2
    assert df.filter(history.match_facets({"scene": "市区", "freq_id": "5"})).count() == 1


def test_prefix_is_literal_and_case_insensitive(spark):
    t = dt.datetime(2018, 8, 2)
    df = hist(spark, [("A", 560001, 1, "Abc%", 1, "s", "否", t), ("A", 1, 1, "xabc", 1, "s", "否", t),
                      ("A", 1, 1, None, 1, "s", "否", t)])
    assert df.filter(history.prefix_match("abc%")).count() == 1
    assert df.filter(history.prefix_match("a_c")).count() == 0
    assert df.filter(history.prefix_match("5600")).count() == 1
    assert df.filter(history.prefix_match("")).count() == 3


def test_run_report_states(spark):
    r = spark.createDataFrame(
        [(1, "t1", "a", dt.datetime(2018, 9, 29, 23, 0), 12.5), (2, "t2", "b", dt.datetime(2018, 9, 1), 30.0),
         (3, "t3", "c", dt.datetime(2018, 9, 2), None)],
        "id bigint, task_id string, name string, create_date timestamp_ntz, runtime double")
    s = spark.createDataFrame([("t1", "STARTED", None, 40, 10), ("t3", "FAILURE", None, 20, 0), ("t9", "SUCCESS", None, 1, 1)],
                              "task_id string, status string, date_done timestamp_ntz, stage1_pct int, stage2_pct int")
    rows = runs.report(r, s, dt.datetime(2018, 10, 1)).collect()
    assert [x.id for x in rows] == [1, 3, 2]
    by = {x.id: x for x in rows}
    assert (by[1].status, by[1].can_stop, by[1].duration_s, by[1].stage1_pct) == ("STARTED", True, 90000.0, 40)
    assert (by[2].status, by[2].duration_s, by[2].stage1_pct, by[2].stage2_pct) == ("UNKNOWN", 30.0, 100, 100)
    assert (by[3].status, by[3].can_stop, by[3].stage2_pct) == ("FAILURE", False, 100)


def test_facets_reach_the_scan(spark, small_dir, capsys):
    history.history_facet_match(spark, small_dir, {"indoor": "否", "freq_id": "5"}).explain()
    pushed = capsys.readouterr().out.split("PushedFilters: ")[1]
    assert "EqualTo(indoor,否)" in pushed and "EqualTo(freq_id,5)" in pushed
    assert history.history_facet_match(spark, small_dir, {"freq_id": "五"}).count() == 0
