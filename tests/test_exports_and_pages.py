"""Reading GBK exports, deep history pages, stored validation results, checks of old remedies."""

import datetime as dt
import random

from cellscope.functions.values import export_safe, with_links
from cellscope.plans import batch, history, requests

# A made-up inventory and load export with odd fields.
CELLS = """remark,enbid,cellid,cellname,freqID,lng,lat,scene,indoor\r
x,1,2," 银江, ""南"" \n二 ",3,120.123456789012,,市区 ,\r
,1,2,,x,NaN,30.5,,否\r
"""
LOAD = """enbid,cellid,prb_percent,pdcp_up_flow,pdcp_down_flow\r
1,2,7.25,NaN,1e-7\r
9,9,1,1,1\r
"""


def test_exports_in_gbk_are_joined(spark, tmp_path):
    for name, text in (("cells", CELLS), ("load", LOAD)):
        (tmp_path / f"{name}.csv").write_bytes(text.encode("gbk"))
    rows = batch.import_exports(spark, f"{tmp_path}/cells.csv", f"{tmp_path}/load.csv").collect()
    assert sorted(map(tuple, rows), key=str) == [
        (1, 2, ' 银江, "南" \n二 ', 3, 120.123456789012, None, "市区 ", None, None, 1e-7, 7.25),
        (1, 2, None, None, None, 30.5, None, "否", None, 1e-7, 7.25)]


def test_links_take_the_rest_of_their_line(spark):
    texts = ['see HTTP://a.b/c "and" http://d\nhttp://\r\nhttps://\n', None, "", "a\x01b"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(with_links(export_safe("t"))).collect()
    assert [r[0] for r in rows] == ['see =HYPERLINK("HTTP://a.b/c "and" http://d")\n=HYPERLINK("http://\r")\nhttps://\n', "NULL", "", "a?b"]


def test_deep_pages_equal_slices_of_the_sorted_matches(spark, monkeypatch):
    r = random.Random(5)
    # Made-up runs, some on one day and one of them long.
    times = [dt.datetime(2018, 7, d, h) for d in (2, 3, 9) for h in (1, 2)]
    rows = [(k, f"c{r.randint(0, 9)}", 5600, k, None, 1, None, None, None, "否", None, None, t)
            for t in times for k in [*range(40), *range(3)]] + [(k, "x", 5600, 1, None, 1, None, None, None, "否", None, None, times[2]) for k in range(3000)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in zip(history.HISTORY_COLUMNS, (
        "long", "string", "int", "int", "string", "int", "double", "double", "string", "string", "string", "string", "timestamp_ntz")))).cache()
    every = history.search_page(df, history.SearchFilters(), 9000, 0).collect()
    assert len(every) == len(rows)
    monkeypatch.setattr(history, "SORTED_ROWS", 0)
    for offset in (0, 42, 43, 85, 86, 1500, 3085, len(rows) - 5, len(rows) + 10):
        assert history.search_page(df, history.SearchFilters(), 60, offset).collect() == every[offset:offset + 60]
    part, left = history.around_page(df, 60, 1500)
    assert part.count() <= 2200 and left < 1000


def test_validation_keeps_accepted_rows_and_rejected_files(spark, mid_dir, tmp_path):
    summary = {r.file: r for r in requests.validate_request_files(spark, mid_dir, f"{tmp_path}").collect()}
    good = {k for k, r in summary.items() if r.status == 0}
    accepted = spark.read.parquet(f"{tmp_path}/accepted")
    assert dict(accepted.dtypes)["enbid"] == "int" and {r.file for r in accepted.collect()} == good
    assert accepted.count() == sum(summary[k].n_rows for k in good)
    assert {r.file for r in spark.read.parquet(f"{tmp_path}/rejected").collect()} == set(summary) - good
    assert spark.read.parquet(f"{tmp_path}/errors").count() == sum(r.n_errors for r in summary.values())
