"""Each stage on odd rows, and all stages in a row on the small tables."""

import random

import pytest

import corpus_pipeline as pipeline

# Names that the stages use inside for columns of their own.
CLASHING = ["spans", "entry", "digest", "score", "quality", "words", "place", "found", "x", "s", "at"]
# A credential invented for the test.
SECRET = "é password = abcdefghijklmnop."


@pytest.fixture(scope="module")
def prose():
    r = random.Random(3)
    return [" ".join(r.choice("abcdefghij") + r.choice("klmnopqrst") * 2 for _ in range(80)) for _ in range(3)]


@pytest.fixture(scope="module")
def docs(spark, prose):
    texts = [(1, prose[0]), (2, prose[0]), (3, None), (4, ""), (5, prose[1]), (5, prose[1]), (6, f"{SECRET} {prose[2]}"),
             (None, SECRET), (7, prose[1] * 200)]
    rows = [(k, t, None, "web", None if t is None else len(t), *["kept"] * len(CLASHING)) for k, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, "
                                 + ", ".join(f"{c} string" for c in CLASHING))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory, prose):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, prose[1]), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(1, None), (None, 1)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder


def ids(df):
    return sorted((r.doc_id for r in df.select("doc_id").collect()), key=lambda k: k or 0)


def test_without_labels_every_document_stays(spark, docs, tables):
    kept = pipeline.good_quality(spark, docs, tables)
    assert kept.schema == docs.schema and ids(kept) == [None, 1, 2, 3, 4, 5, 5, 6, 7]


def test_one_document_of_each_group_stays(spark, docs, tables):
    kept = pipeline.one_of_each(spark, docs, tables)
    assert kept.schema == docs.schema
    # 1 and 2 are copies, as are both rows of 5, of which 7 only holds repeats.
    assert [k for k in ids(kept) if k not in (1, 2, 5, 7)] == [None, 3, 4, 6]
    assert len([k for k in ids(kept) if k in (1, 2)]) == len([k for k in ids(kept) if k in (5, 7)]) == 1


def test_documents_with_benchmark_passages_go(spark, docs, tables):
    kept = pipeline.without_benchmarks(spark, docs, tables)
    assert kept.schema == docs.schema and ids(kept) == [None, 1, 2, 3, 4, 6]


def test_credentials_are_masked_and_nothing_else_changes(spark, docs, tables, prose):
    kept = pipeline.without_secrets(spark, docs, tables)
    assert [(f.name, f.dataType) for f in kept.schema] == [(f.name, f.dataType) for f in docs.schema]
    assert kept.count() == docs.count()
    rows = {r.doc_id: r for r in kept.collect()}
    assert rows[None].text == f"é {pipeline.MASK}"
    text = f"é {pipeline.MASK} {prose[2]}"
    assert (rows[6].text, rows[6].n_chars) == (text, len(text))
    assert {r for r in rows.values() if r.doc_id not in (6, None)} == {r for r in docs.collect() if r.doc_id not in (6, None)}


def test_rows_of_one_doc_id_lose_their_own_credentials(spark, tables):
    # Credentials invented for the test.
    texts = ["password = abcdefghijklmnop", "a longer text, then token: 0123456789abcdefg", "nothing", "nothing"]
    docs = spark.createDataFrame([(1, t, len(t)) for t in texts], "doc_id long, text string, n_chars long")
    kept = pipeline.without_secrets(spark, docs, tables)
    assert sorted(r.text for r in kept.collect()) == [pipeline.MASK, f"a longer text, then {pipeline.MASK}", "nothing", "nothing"]
    assert pipeline.one_of_each(spark, docs, tables).count() == 3


@pytest.mark.parametrize("stage", [f for _, f in pipeline.STAGES])
def test_empty_tables_stay_empty(spark, docs, tables, stage):
    assert stage(spark, docs.limit(0), tables).count() == 0


def test_all_stages_in_a_row(spark, small_dir):
    rows = pipeline.run(spark, small_dir).collect()
    pieces = {(r.doc_id, r.piece) for r in rows}
    assert 0 < len(pieces) == len(rows)
    assert len({r.doc_id for r in rows}) < spark.read.parquet(f"{small_dir}/documents.parquet").count()
