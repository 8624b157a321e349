import datetime as dt

from cellscope.operators import validation as V

HEADER = ["province", "city", "enbid", "cellid", "cellname"]
T0 = dt.datetime(2018, 8, 3, 9, 0)


def raw(spark, rows):
    return spark.createDataFrame(
        [(f, T0, h, n, v) for f, h, n, v in rows],
        "file string, uploaded_at timestamp_ntz, header array<string>, row_no bigint, values array<string>")


def test_invalid_values_and_summary(spark):
    df = raw(spark, [
        ("a.xlsx", HEADER, 1, ["P", "C", "1", "49", "x"]),
        ("a.xlsx", HEADER, 2, ["P", "C", "", "abc", "y"]),
        ("a.xlsx", HEADER, 3, ["P", "C", "12.7", "50", "z"]),
        ("b.xlsx", HEADER, 1, ["P", "C", " 560123.0 ", "1", "w"]),
    ])
    bad = sorted((r.file, r.ref, r.reason) for r in V.invalid_values(df).collect())
    assert bad == [("a.xlsx", "R2C3", "empty"), ("a.xlsx", "R2C4", "not_numeric")]
    summ = {r.file: r for r in V.validation_summary(df).collect()}
    assert summ["a.xlsx"].error_rows == [2, 2]
    assert summ["a.xlsx"].status == 1 and summ["a.xlsx"].n_errors == 2
    assert summ["b.xlsx"].status == 0 and summ["b.xlsx"].missing == []


def test_missing_header_rejects_file(spark):
    df = raw(spark, [("c.xlsx", ["province", "city", "enbid", "cellid"], 1, ["P", "C", "1", "2"]),
                     ("d.xlsx", ["province", "city", "ENBID", "cellid", "cellname "], 1, ["P", "C", "1", "2", "n"])])
    miss = {r.file: r.missing for r in V.missing_columns(df).collect()}
    assert miss == {"c.xlsx": ["cellname"], "d.xlsx": ["enbid", "cellname"]}
    assert V.accepted_requests(df).count() == 0


def test_decimal_text_rules(spark):
    values = ["12", "12.0", "+3", ".5", "12.", "nan", "1e3", "#N/A", "１２", "\t12", "-", "."]
    df = raw(spark, [("e.xlsx", HEADER, i + 1, ["P", "C", v, "1", "n"]) for i, v in enumerate(values)])
    bad = {r.row_no for r in V.invalid_values(df).collect()}
    assert bad == {6, 7, 8, 9, 10, 11, 12}


def test_accepted_requests_parse_whole_keys(spark):
    df = raw(spark, [("f.xlsx", ["cellid", "enbid", "province", "city", "cellname", "备注"], 1,
                      ["49.0", "560000", "P", "C ", "n", "x"]),
                     ("f.xlsx", ["cellid", "enbid", "province", "city", "cellname", "备注"], 2,
                      ["12.7", "560000", "P", "C", "n", None])])
    rows = sorted(V.accepted_requests(df).collect(), key=lambda r: r.row_no)
    assert (rows[0].enbid, rows[0].cellid, rows[0].city) == (560000, 49, "C ")
    assert rows[1].cellid is None


def test_short_row_value_is_empty(spark):
    df = raw(spark, [("g.xlsx", HEADER, 1, ["P", "C", "1"])])
    bad = [(r.ref, r.reason) for r in V.invalid_values(df).collect()]
    assert bad == [("R1C4", "empty")]


def test_annotations_and_null_rows(spark):
    df = raw(spark, [("h.xlsx", HEADER, 1, ["P", "C", "", "x1", "n"]),
                     ("h.xlsx", HEADER, 2, [None, "C", "5", "6", "n"])])
    ann = {r.row_no: (r.enbid_text, r.cellid_text) for r in V.annotate_errors(df).collect()}
    assert ann[1] == (V.EMPTY_NOTE, "x1" + V.NOT_NUMERIC_NOTE)
    assert ann[2] == ("5", "6")
    nulls = {r.row_no: r.empty_columns for r in V.null_rows(df).collect()}
    assert nulls == {1: ["enbid"], 2: ["province"]}
