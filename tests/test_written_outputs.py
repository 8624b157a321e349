"""Jobs that write files or tables: what they leave is read back."""

import glob
import json

from cellscope.plans import history, requests


def test_history_csv_files(spark, mid_dir, tmp_path):
    rows = history.history_export_csv(spark, mid_dir, rows_per_file=100, out_dir=f"file://{tmp_path}")
    parts = sorted(glob.glob(f"{tmp_path}/*.csv"))
    assert len(parts) == -(-rows.count() // 100)
    assert all(open(p, "rb").read(3) == b"\xef\xbb\xbf" for p in parts)


def test_history_json_keeps_nulls(spark, mid_dir, tmp_path):
    rows = history.export_history_json(spark, mid_dir, out_dir=f"{tmp_path}/out")
    lines = [json.loads(x) for p in glob.glob(f"{tmp_path}/out/*.json") for x in open(p, encoding="utf-8")]
    assert len(lines) == rows.count() and all(set(x) == set(rows.columns) for x in lines)


def test_requests_are_staged_anew(spark, mid_dir):
    first = requests.stage_request_table(spark, mid_dir, "staged_for_test").count()
    requests.stage_request_table(spark, mid_dir, "staged_for_test")
    assert spark.table("staged_for_test").count() == first > 0
