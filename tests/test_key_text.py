from pyspark.sql import functions as F

from cellscope.functions import values


def test_keys_do_not_end_in_a_line_feed(spark):
    df = spark.createDataFrame([("12",), ("12\n",), ("12.0",), ("12.0\n",)], "t string")
    got = df.select(values.is_decimal_text("t"), values.parse_whole_key("t"), values.cell_no_to_int(F.col("t"))).collect()
    assert [tuple(r) for r in got] == [(True, 12, 12), (False, None, None), (True, 12, None), (False, None, None)]
