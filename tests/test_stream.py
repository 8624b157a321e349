import datetime as dt
import os

from pyspark.sql import functions as F

from cellscope.plans import inputs
from cellscope.streaming import requests as stream

HEADER = ["province", "city", "enbid", "cellid", "cellname"]


def test_stream_processes_each_upload_once(spark, tmp_path, small_dir):
    src = tmp_path / "uploads"
    cells = inputs.cells(spark, small_dir)
    key = cells.select("enbid", "cellid").first()
    # made-up uploads for the test: one good file, one with a bad key
    good = [("u1.xlsx", dt.datetime(2018, 8, 3, 9), HEADER, 1, ["P", "C", str(key.enbid), f"{key.cellid}.0", "n"])]
    bad = [("u2.xlsx", dt.datetime(2018, 8, 3, 10), HEADER, 1, ["P", "C", "abc", "1", "n"])]
    schema = "file string, uploaded_at timestamp_ntz, header array<string>, row_no bigint, values array<string>"
    spark.createDataFrame(good, schema).write.parquet(str(src / "batch1"))
    root = str(tmp_path / "out")

    def run():
        q = stream.start(spark, str(src / "*"), cells, inputs.cell_load(spark, small_dir),
                         inputs.mr_samples(spark, small_dir), f"{root}/history", f"{root}/catalog",
                         f"{root}/errors", f"{root}/received", f"{root}/ckpt")
        q.awaitTermination()

    run()
    n1 = spark.read.parquet(f"{root}/history").count()
    assert n1 >= 1
    spark.createDataFrame(bad, schema).write.parquet(str(src / "batch2"))
    run()  # restart: only the new file is read; it is rejected
    hist = spark.read.parquet(f"{root}/history")
    assert hist.count() == n1
    assert spark.read.parquet(f"{root}/errors").filter(F.col("file") == "u2.xlsx").count() == 1
    run()  # nothing new: nothing changes
    assert spark.read.parquet(f"{root}/history").count() == n1
    assert os.path.isdir(f"{root}/catalog")


def test_upload_in_two_parts_and_a_repeated_batch(spark, tmp_path, small_dir):
    cells, load = inputs.cells(spark, small_dir), inputs.cell_load(spark, small_dir)
    key, root = cells.select("enbid", "cellid").first(), str(tmp_path)
    schema = "file string, uploaded_at timestamp_ntz, header array<string>, row_no bigint, values array<string>"

    def process(number, row_no, hour, enbid=str(key.enbid)):
        # one made-up row of an upload that arrives in parts
        row = ("u.xlsx", dt.datetime(2018, 8, 3), HEADER, row_no, ["P", "C", enbid, str(key.cellid), "n"])
        stream.process_uploads(spark.createDataFrame([row], schema), number, cells, load,
                               inputs.mr_samples(spark, small_dir), f"{root}/history", f"{root}/catalog",
                               f"{root}/errors", f"{root}/received", clock=lambda: dt.datetime(2018, 8, 3, hour))
        rows = stream.accepted_history(spark, f"{root}/history", f"{root}/errors")
        return {(r.row_no, r.finish_time.hour) for r in rows.collect()}

    assert process(0, 1, 9) == {(1, 9)}
    assert process(1, 2, 10) == {(1, 10), (2, 10)}
    assert process(1, 2, 15) == {(1, 10), (2, 10)}  # the same batch again, hours later
    assert process(2, 3, 16, "abc") == set()  # one faulty key rejects the whole upload


def test_a_batch_reads_only_its_own_uploads(spark, tmp_path):
    # made-up uploads for the test
    def rows(*names):
        return spark.createDataFrame([(n, dt.datetime(2018, 8, 3), HEADER, 1, ["P", "C", "1", "1", "n"]) for n in names],
                                     "file string, uploaded_at timestamp_ntz, header array<string>, row_no bigint, values array<string>")

    stream.receive(rows("a.xlsx", "b.xlsx"), 0, f"{tmp_path}", dt.datetime(2018, 8, 3, 9))
    got = stream.receive(rows("b.xlsx", "c.xlsx"), 1, f"{tmp_path}", dt.datetime(2018, 8, 3, 10))
    assert sorted((r.file, r.finish_time.hour) for r in got.collect()) == [("b.xlsx", 10), ("b.xlsx", 10), ("c.xlsx", 10)]
    a = stream.run_id_of(F.lit("a.xlsx"))
    assert not [f for f in got.inputFiles() if spark.range(1).select(a.alias("k")).first().k in f]
    assert stream.receive(rows(), 2, f"{tmp_path}", dt.datetime(2018, 8, 3, 11)).count() == 0
