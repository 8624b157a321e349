"""Search, paging, counting, batching and export of stored diagnoses.

One filter ``Column`` is built from the user's choices and shared by the
count, the page and the exports, so they always agree.  Filters compare
bare columns, which lets Catalyst push them into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.functions.values import cell_key, export_safe, with_links
from cellscope.operators import remedy as R
from cellscope.operators.positions import batch_size, with_positions
from cellscope.plans import inputs
from cellscope.schemas import HISTORY_COLUMNS
from cellscope.sources.tables import read_table

# The facet value that switches a facet filter off.
ALL = "全部"
NUMERIC_FACETS = {"freq_id"}


def prefix_match(text: str) -> Column:
    """enbid (as decimal text) or cellname starts with ``text``; literal and
    case-insensitive; empty text matches every row."""
    if text == "":
        return F.lit(True)
    t = F.lit(text.lower())
    return F.coalesce(F.startswith(F.lower(F.col("enbid").cast("string")), t), F.lit(False)) | \
        F.coalesce(F.startswith(F.lower(F.col("cellname")), t), F.lit(False))


def contains_match(text: str) -> Column:
    """enbid (as decimal text) or cellname contains ``text`` anywhere."""
    if text == "":
        return F.lit(True)
    t = F.lit(text.lower())
    return F.coalesce(F.contains(F.lower(F.col("enbid").cast("string")), t), F.lit(False)) | \
        F.coalesce(F.contains(F.lower(F.col("cellname")), t), F.lit(False))


def in_period(start: dt.datetime | None, end: dt.datetime | None) -> Column:
    """start < finish_time < end, both bounds exclusive."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("finish_time") > F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        cond = cond & (F.col("finish_time") < F.lit(end).cast("timestamp_ntz"))
    return cond


def in_scope(selection: list[tuple[str, str]]) -> Column:
    """Rows of picked cities or picked cells (``enbid_cellid``).

    A province pick selects every non-null city.  An empty selection
    matches nothing.
    """
    cities = sorted({v for kind, v in selection if kind == "city"})
    cells = sorted({v for kind, v in selection if kind == "cell"})
    province = any(kind == "province" for kind, _ in selection)
    cond = F.lit(False)
    if province:
        cond = cond | F.col("city").isNotNull()
    if cities:
        cond = cond | F.col("city").isin(*cities)
    if cells:
        cond = cond | cell_key("enbid", "cellid").isin(*cells)
    return cond


def match_facets(facets: dict[str, str | None]) -> Column:
    """Equality on each facet column unless its value is ``全部`` or empty.
    A band is picked by its number; null never matches."""
    cond = F.lit(True)
    for column, value in facets.items():
        if value is None or value == "" or value == ALL:
            continue
        if column in NUMERIC_FACETS:
            number = int(value) if str(value).isdecimal() else None
            cond = cond & (F.col(column) == F.lit(number).cast("int"))
        else:
            cond = cond & (F.col(column) == F.lit(value))
    return cond


@dataclass
class SearchFilters:
    """The history search form."""
    text: str = "56"
    start: dt.datetime | None = dt.datetime(2018, 7, 1)
    end: dt.datetime | None = dt.datetime(2018, 9, 1)
    selection: list = field(default_factory=lambda: [("province", "")])
    facets: dict = field(default_factory=lambda: {"indoor": "否", "scene": ALL, "freq_id": ALL})

    def predicate(self) -> Column:
        return (prefix_match(self.text) & in_period(self.start, self.end)
                & in_scope(self.selection) & match_facets(self.facets))


def history_order(df: DataFrame) -> list[Column]:
    """finish_time, row_index, then every other column, ascending, nulls first."""
    rest = [c for c in df.columns if c not in ("finish_time", "row_index")]
    return [F.col(c).asc_nulls_first() for c in ["finish_time", "row_index"] + rest]


def search(history: DataFrame, filters: SearchFilters) -> DataFrame:
    return history.filter(filters.predicate())


#: Up to so many rows are sorted in one place to get a page.
SORTED_ROWS = 10_000


def around_page(matches: DataFrame, limit: int, offset: int) -> tuple[DataFrame, int]:
    """The part of ``matches`` that holds a page, and how many rows of it come
    before the page.

    Matches are counted per day, then per run of the days in question, then per
    thousand rows of those runs, so only rows near the page are read whole.
    """
    time, zero = F.col("finish_time"), F.lit(0).cast("long")
    block = F.floor(F.coalesce("row_index", F.lit(-1)) / 1000)
    for key in ((F.to_date(time).cast("timestamp_ntz"), zero), (time, zero), (time, block)):
        before, first, last, skipped = 0, None, None, 0
        counts = matches.groupBy(key[0].alias("t"), key[1].alias("b")).count().orderBy(F.asc_nulls_first("t"), "b")
        for found in counts.toLocalIterator():
            if before <= offset:
                first, skipped = found, before
            last, before = found, before + found["count"]
            if before >= offset + limit:
                break
        if first is None or first.t is None:  # rows without a time come first
            continue
        low, high = (F.struct(F.lit(str(x.t)).cast("timestamp_ntz"), F.lit(x.b).cast("long")) for x in (first, last))
        # The plain comparison of times reaches the scan.
        matches = matches.filter((time >= low["col1"]) & F.struct(*key).between(low, high))
        offset -= skipped
    return matches, offset


def search_page(history: DataFrame, filters: SearchFilters, limit: int, offset: int) -> DataFrame:
    """One page of the ordered matches.  However deep it lies, only rows near
    it are sorted."""
    m = search(history, filters)
    if offset + limit > SORTED_ROWS:
        m, offset = around_page(m, limit, offset)
    return m.orderBy(*history_order(m)).offset(offset).limit(limit)


def search_count(history: DataFrame, filters: SearchFilters) -> DataFrame:
    return search(history, filters).agg(F.count(F.lit(1)).alias("total"))


def positioned(history: DataFrame) -> DataFrame:
    return with_positions(history, history_order(history))


# --- reports over (spark, base) ------------------------------------------------------

def _history(spark: SparkSession, base: str) -> DataFrame:
    return inputs.history(spark, base).select(*HISTORY_COLUMNS)


def history_prefix_search(spark: SparkSession, base: str, text: str = "5600") -> DataFrame:
    """Diagnoses whose enbid or cell name starts with the typed text."""
    return _history(spark, base).filter(prefix_match(text))


def history_contains_search(spark: SparkSession, base: str, text: str = "体育") -> DataFrame:
    """Diagnoses whose enbid or cell name contains the typed text."""
    return _history(spark, base).filter(contains_match(text))


def history_in_period(spark: SparkSession, base: str,
                      start: dt.datetime = dt.datetime(2018, 8, 1),
                      end: dt.datetime = dt.datetime(2018, 8, 15)) -> DataFrame:
    """Diagnoses finished strictly between two times."""
    return _history(spark, base).filter(in_period(start, end))


def history_in_scope(spark: SparkSession, base: str,
                     selection: list[tuple[str, str]] | None = None) -> DataFrame:
    """Diagnoses of picked cities or cells.

    Without a selection, the first city in sort order and cell 560000_49
    are picked, the view a planner gets when opening the tree.
    """
    h = _history(spark, base)
    if selection is None:
        first_city = h.agg(F.min("city")).first()[0]
        selection = [("cell", "560000_49")]
        if first_city is not None:
            selection.append(("city", first_city))
    return h.filter(in_scope(selection))


def history_facet_match(spark: SparkSession, base: str,
                        facets: dict | None = None) -> DataFrame:
    """Diagnoses matching the indoor, scene and band facets."""
    facets = facets or {"indoor": "否", "scene": "市区", "freq_id": ALL}
    return _history(spark, base).filter(match_facets(facets))


def history_search_page(spark: SparkSession, base: str, filters: SearchFilters | None = None,
                        limit: int = 100, offset: int = 200) -> DataFrame:
    """One page of the history search in finish-time order."""
    return search_page(_history(spark, base), filters or SearchFilters(), limit, offset)


def history_search_count(spark: SparkSession, base: str,
                         filters: SearchFilters | None = None) -> DataFrame:
    """Number of diagnoses matching the history search."""
    return search_count(_history(spark, base), filters or SearchFilters())


def history_export_csv(spark: SparkSession, base: str, filters: SearchFilters | None = None,
                       rows_per_file: int = 30_000, out_dir: str | None = None) -> DataFrame:
    """Write all matches in order to CSV files in ``out_dir`` (a fresh scratch
    folder by default); returns them with their position and part number."""
    from cellscope.session import scratch_path, stored
    from cellscope.sources import sinks
    m = search(_history(spark, base), filters or SearchFilters())
    p = stored(positioned(m), "matches")
    sinks.export_csv(p, out_dir or scratch_path(spark, "history-csv"), rows_per_file).collect()  # a row per file
    return p.withColumn("part_no", F.floor(F.col("position") / rows_per_file).cast("int"))


def history_batches(spark: SparkSession, base: str) -> DataFrame:
    """The ordered history cut into delivery batches with running counts."""
    h = _history(spark, base)
    p = positioned(h)
    total = p.agg(F.count(F.lit(1))).first()[0]
    size = batch_size(total)
    batch = F.floor(F.col("position") / size)
    delivered = F.least((batch + 1) * size, F.lit(total))
    return p.select("position", batch.cast("int").alias("batch_id"),
                    delivered.cast("long").alias("delivered"),
                    "finish_time", "row_index", "enbid", "cellid")


def history_neighbor_rows(spark: SparkSession, base: str) -> DataFrame:
    """One row per stored neighbour of each diagnosis."""
    h = inputs.history(spark, base)
    schema = ("array<struct<enbid:int,cellid:int,freqID:int,prb_percent:double,"
              "`距离`:string,`是否高负荷`:boolean,`同站点是否可扩载频`:boolean>>")
    parsed = h.select("finish_time", "row_index", "enbid", "cellid",
                      F.from_json(F.col("n_cell"), schema, {"allowNonNumericNumbers": "true"}).alias("nb"))
    ex = parsed.select("finish_time", "row_index", "enbid", "cellid", F.explode("nb").alias("n"))
    dist_text = F.regexp_extract(F.col("n.`距离`"), r"^\s*([-+]?[0-9]*\.?[0-9]+)", 1)
    return ex.select(
        "finish_time", "row_index", "enbid", "cellid",
        F.col("n.enbid").alias("nb_enbid"), F.col("n.cellid").alias("nb_cellid"),
        F.col("n.freqID").alias("nb_freq_id"),
        F.when(dist_text != "", dist_text.try_cast("double")).alias("distance_m"),
        F.col("n.`是否高负荷`").alias("is_high_load"),
        F.col("n.`同站点是否可扩载频`").alias("can_add_carrier"),
        F.nanvl(F.col("n.prb_percent"), F.lit(None).cast("double")).alias("prb_percent"))


def history_action_summary(spark: SparkSession, base: str) -> DataFrame:
    """Stored diagnoses per city and remedy action."""
    h = inputs.history(spark, base).withColumn("action", R.action_of_result(F.col("result")))
    return h.groupBy("city", "action").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("enbid", "cellid").alias("n_cells"))


def repeat_busy_cells(spark: SparkSession, base: str, min_runs: int = 3) -> DataFrame:
    """Cells diagnosed in at least ``min_runs`` separate runs."""
    h = inputs.history(spark, base)
    g = h.groupBy("enbid", "cellid").agg(
        F.countDistinct("finish_time").alias("n_runs"),
        F.count(F.lit(1)).alias("n_rows"),
        F.min("finish_time").alias("first_seen"),
        F.max("finish_time").alias("last_seen"))
    return g.filter(F.col("n_runs") >= min_runs)


def sanitize_export_text(spark: SparkSession, base: str) -> DataFrame:
    """History text made safe for spreadsheets."""
    h = inputs.history(spark, base)
    return h.select("finish_time", "row_index",
                    *[export_safe(F.col(c)).alias(c)
                      for c in ("city", "cellname", "scene", "indoor", "result", "n_cell")])


def export_text_with_links(spark: SparkSession, base: str) -> DataFrame:
    """Addresses and contents of web pages as spreadsheet text with links."""
    pages = read_table(spark, base, "pages")
    return pages.select("page_id", *(with_links(export_safe(F.col(c))).alias(c) for c in ("url", "html")))


def export_history_json(spark: SparkSession, base: str,
                        start: dt.datetime = dt.datetime(2018, 8, 1),
                        end: dt.datetime = dt.datetime(2018, 9, 1), out_dir: str | None = None) -> DataFrame:
    """Write the diagnoses of a period to JSON lines in ``out_dir`` (a fresh
    scratch folder by default), null fields included; returns them."""
    from cellscope.session import scratch_path
    from cellscope.sources import sinks
    rows = _history(spark, base).filter(in_period(start, end))
    sinks.write_json(rows, out_dir or scratch_path(spark, "history-json"))
    return rows
