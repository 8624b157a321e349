"""Reference SQL (DuckDB dialect) for queries whose result plain SQL can
state; the test suite compares the Spark jobs with it.  Tables are views
named after the Parquet files.  Timestamps are naive wall-clock values."""

# Load counters with NaN and infinities as null, and the high-load flag.
_LOAD = """
  SELECT enbid, cellid,
         CASE WHEN isnan(pdcp_up_flow) OR isinf(pdcp_up_flow) THEN NULL ELSE pdcp_up_flow END AS pdcp_up_flow,
         CASE WHEN isnan(pdcp_down_flow) OR isinf(pdcp_down_flow) THEN NULL ELSE pdcp_down_flow END AS pdcp_down_flow,
         CASE WHEN isnan(prb_percent) OR isinf(prb_percent) THEN NULL ELSE prb_percent END AS prb_percent
  FROM cell_load
"""

_HIGH = ("coalesce(pdcp_up_flow > 20 AND pdcp_down_flow > 80 AND prb_percent > 7, false)")

# Cells with NaN/infinite coordinates and empty strings normalised to null.
_CELLS = """
  SELECT enbid, cellid, nullif(cellname, '') AS cellname, freq_id,
         CASE WHEN isnan(lng) OR isinf(lng) THEN NULL ELSE lng END AS lng,
         CASE WHEN isnan(lat) OR isinf(lat) THEN NULL ELSE lat END AS lat,
         nullif(scene, '') AS scene, nullif(indoor, '') AS indoor
  FROM cells
"""

ORACLE_SQL: dict[str, str] = {
    "history_in_period": """
        SELECT * FROM diagnosis_history
        WHERE finish_time > TIMESTAMP '2018-08-01 00:00:00' AND finish_time < TIMESTAMP '2018-08-15 00:00:00'""",
    "history_prefix_search": """
        SELECT * FROM diagnosis_history
        WHERE starts_with(lower(CAST(enbid AS VARCHAR)), '5600') OR coalesce(starts_with(lower(cellname), '5600'), false)""",
    "history_contains_search": """
        SELECT * FROM diagnosis_history
        WHERE contains(lower(CAST(enbid AS VARCHAR)), '体育') OR coalesce(contains(lower(cellname), '体育'), false)""",
    "history_facet_match": "SELECT * FROM diagnosis_history WHERE indoor = '否' AND scene = '市区'",
    "history_search_count": """
        SELECT count(*) AS total FROM diagnosis_history
        WHERE (starts_with(lower(CAST(enbid AS VARCHAR)), '56') OR coalesce(starts_with(lower(cellname), '56'), false))
          AND finish_time > TIMESTAMP '2018-07-01 00:00:00' AND finish_time < TIMESTAMP '2018-09-01 00:00:00'
          AND city IS NOT NULL AND indoor = '否'""",
    "runs_with_state": """
        SELECT r.id, r.task_id, r.create_date, coalesce(s.status, 'UNKNOWN') AS status, s.date_done
        FROM runs r LEFT JOIN run_state s ON r.task_id = s.task_id""",
    "run_report": """
        SELECT r.id, r.task_id, r.name, r.create_date, coalesce(s.status, 'UNKNOWN') AS status,
               coalesce(s.status, '') = 'STARTED' AS can_stop,
               CASE WHEN s.status = 'STARTED'
                    THEN CAST(date_diff('second', r.create_date, TIMESTAMP '2018-10-01 00:00:00') AS DOUBLE)
                    ELSE r.runtime END AS duration_s,
               CASE WHEN s.status = 'STARTED' THEN s.stage1_pct ELSE 100 END AS stage1_pct,
               CASE WHEN s.status = 'STARTED' THEN s.stage2_pct ELSE 100 END AS stage2_pct
        FROM runs r LEFT JOIN run_state s ON r.task_id = s.task_id""",
    "newest_runs": """
        SELECT id, name, create_date,
               CAST(row_number() OVER (ORDER BY create_date DESC, id DESC) AS INTEGER) AS rank
        FROM runs""",
    "high_load_cells": f"""
        SELECT enbid, cellid, count(*) AS n_high_rows,
               EXISTS (SELECT 1 FROM cells c WHERE c.enbid = h.enbid AND c.cellid = h.cellid) AS in_inventory
        FROM (SELECT DISTINCT * FROM ({_LOAD}) WHERE {_HIGH}) h
        GROUP BY enbid, cellid""",
    "load_cell_load": f"SELECT *, {_HIGH} AS is_high_load FROM ({_LOAD})",
    "load_cells": _CELLS,
    "cells_with_load": f"""
        SELECT c.*, l.pdcp_up_flow, l.pdcp_down_flow, l.prb_percent, {_HIGH} AS is_high_load
        FROM (SELECT DISTINCT * FROM ({_CELLS})) c
        LEFT JOIN (SELECT DISTINCT * FROM ({_LOAD})) l ON c.enbid = l.enbid AND c.cellid = l.cellid""",
    "repeat_busy_cells": """
        SELECT enbid, cellid, count(DISTINCT finish_time) AS n_runs, count(*) AS n_rows,
               min(finish_time) AS first_seen, max(finish_time) AS last_seen
        FROM diagnosis_history GROUP BY enbid, cellid HAVING count(DISTINCT finish_time) >= 3""",
    "scan_mr_period": """
        SELECT enb_id AS enbid,
               CASE WHEN regexp_full_match(trim(cell_no), '[+-]?[0-9]+') THEN TRY_CAST(trim(cell_no) AS INTEGER) END AS cellid,
               start_time, longitude AS lng, latitude AS lat
        FROM mr_samples
        WHERE year = 2018 AND month = 8 AND day = 1 AND hour = 11
          AND longitude IS NOT NULL AND latitude IS NOT NULL""",
    "cell_centroids": """
        SELECT enbid, cellid, count(*) AS n_samples, avg(lng) AS lng, avg(lat) AS lat FROM (
          SELECT enb_id AS enbid,
                 CASE WHEN regexp_full_match(trim(cell_no), '[+-]?[0-9]+') THEN TRY_CAST(trim(cell_no) AS INTEGER) END AS cellid,
                 longitude AS lng, latitude AS lat
          FROM mr_samples
          WHERE year = 2018 AND month = 8 AND day = 1 AND hour = 11
            AND longitude IS NOT NULL AND latitude IS NOT NULL)
        WHERE enbid IS NOT NULL AND cellid IS NOT NULL
        GROUP BY enbid, cellid""",
    "history_action_summary": """
        SELECT city, action, count(*) AS n_rows, count(DISTINCT (enbid, cellid)) AS n_cells FROM (
          SELECT city, enbid, cellid,
                 CASE WHEN result IS NULL OR trim(result) = 'null' THEN 'NO_SAMPLES'
                      WHEN starts_with(t, '优化方法负载均衡') THEN 'LOAD_BALANCE'
                      WHEN starts_with(t, '原站点扩载频') THEN 'ADD_CARRIER'
                      WHEN starts_with(t, '新增室分系统') THEN 'INDOOR_SYSTEM'
                      WHEN starts_with(t, '优先考虑优化手段') THEN 'OPTIMIZE_FIRST'
                      WHEN starts_with(t, '建站点为') THEN 'NEW_SITE'
                      WHEN starts_with(t, '新增L800M小区') THEN 'NEW_L800_CELL'
                      WHEN starts_with(t, '用1.8G或者2.1G吸收') THEN 'OFFLOAD_HIGH_BAND'
                      ELSE 'OTHER' END AS action
          FROM (SELECT *, CASE WHEN json_valid(result) AND json_type(result) = 'VARCHAR' THEN json_extract_string(result, '$')
                               WHEN json_valid(result) AND json_type(result) = 'ARRAY' THEN json_extract_string(result, '$[0]')
                          END AS t
                FROM diagnosis_history))
        GROUP BY city, action""",
}

# Typed requests of accepted upload files.
_BAD_VALUES = """
  SELECT file, row_no, CAST(col_no AS INTEGER) AS col_no,
         CASE WHEN v IS NULL OR trim(v, ' ') = '' THEN 'empty' ELSE 'not_numeric' END AS reason
  FROM (SELECT file, row_no, name, col_no, "values"[col_no] AS v
        FROM (SELECT file, row_no, "values", unnest(header) AS name,
                     generate_subscripts(header, 1) AS col_no FROM request_rows))
  WHERE name IN ('enbid', 'cellid')
    AND (v IS NULL OR trim(v, ' ') = ''
         OR NOT regexp_full_match(trim(v, ' '), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)'))
"""

_ACCEPTED_FILES = f"""
  SELECT file FROM request_rows GROUP BY file
  HAVING bool_and(list_has_all(header, ['province', 'city', 'enbid', 'cellid', 'cellname']))
     AND file NOT IN (SELECT file FROM ({_BAD_VALUES}))
"""


def _key(name: str) -> str:
    v = f"trim(\"values\"[list_position(header, '{name}')], ' ')"
    return (f"CASE WHEN regexp_full_match({v}, '[+-]?([0-9]+\\.?0*|\\.0+)') "
            f"THEN TRY_CAST(CASE WHEN regexp_replace({v}, '\\.0*$', '') IN ('', '+', '-') THEN '0' "
            f"ELSE regexp_replace({v}, '\\.0*$', '') END AS INTEGER) END")


_REQUESTS = f"""
  SELECT file, row_no, "values"[list_position(header, 'province')] AS province,
         "values"[list_position(header, 'city')] AS city,
         {_key('enbid')} AS enbid, {_key('cellid')} AS cellid,
         "values"[list_position(header, 'cellname')] AS cellname
  FROM request_rows WHERE file IN ({_ACCEPTED_FILES})
"""


def _haversine(lng1: str, lat1: str, lng2: str, lat2: str) -> str:
    return (f"2.0 * asin(sqrt(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + "
            f"cos(radians({lat1})) * cos(radians({lat2})) * pow(sin((radians({lng2}) - radians({lng1})) / 2), 2)))"
            f" * 6371.393 * 1000.0")


def _pairs(sources: str, rounded: bool) -> str:
    if rounded:
        nb_lng, nb_lat = "round(c.lng, 6)", "round(c.lat, 6)"
        dist = f"round({_haversine('round(s.lng, 6)', 'round(s.lat, 6)', nb_lng, nb_lat)}, 2)"
    else:
        nb_lng, nb_lat = "c.lng", "c.lat"
        dist = _haversine("s.lng", "s.lat", "c.lng", "c.lat")
    return f"""
  SELECT * FROM (
    SELECT s.enbid, s.cellid, s.lng, s.lat, c.enbid AS nb_enbid, c.cellid AS nb_cellid,
           c.cellname AS nb_cellname, c.freq_id AS nb_freq_id, {nb_lng} AS nb_lng, {nb_lat} AS nb_lat,
           {dist} AS distance_m, {_HIGH} AS nb_high_load
    FROM ({sources}) s
    JOIN (SELECT DISTINCT * FROM ({_CELLS}) WHERE lng IS NOT NULL AND lat IS NOT NULL) c
      ON s.enbid <> c.enbid
    LEFT JOIN (SELECT DISTINCT * FROM ({_LOAD})) l ON c.enbid = l.enbid AND c.cellid = l.cellid)
  WHERE distance_m < 300
"""


_REQUEST_SOURCES = f"""
  SELECT DISTINCT enbid, cellid, lng, lat FROM ({_CELLS}) c
  WHERE lng IS NOT NULL AND lat IS NOT NULL
    AND EXISTS (SELECT 1 FROM ({_REQUESTS}) r WHERE r.enbid = c.enbid AND r.cellid = c.cellid)
"""

_CATALOG_SOURCES = f"""
  SELECT DISTINCT enbid, cellid, lng, lat FROM ({_CELLS}) c
  WHERE lng IS NOT NULL AND lat IS NOT NULL
    AND EXISTS (SELECT 1 FROM cell_catalog k WHERE k.enbid = c.enbid AND k.cellid = c.cellid)
"""

ORACLE_SQL.update({
    "request_invalid_values": f"""
        SELECT file, row_no, col_no, 'R' || row_no || 'C' || col_no AS ref, reason FROM ({_BAD_VALUES})""",
    "accepted_requests": _REQUESTS,
    "stage_request_table": f"SELECT province, city, enbid, cellid FROM ({_REQUESTS})",
    "neighbor_pairs": _pairs(_REQUEST_SOURCES, rounded=True),
    "neighbor_pairs_exact": _pairs(_CATALOG_SOURCES, rounded=False),
    "unknown_requested_cells": f"""
        SELECT enbid, cellid, count(*) AS n_requests, count(DISTINCT file) AS n_files FROM ({_REQUESTS}) r
        WHERE NOT EXISTS (SELECT 1 FROM cells c WHERE c.enbid = r.enbid AND c.cellid = r.cellid)
        GROUP BY enbid, cellid""",
    "samples_by_request": f"""
        SELECT r.file, r.row_no, r.enbid, r.cellid, count(m.enb_id) AS n_samples
        FROM ({_REQUESTS}) r LEFT JOIN (
          SELECT enb_id,
                 CASE WHEN regexp_full_match(trim(cell_no), '[+-]?[0-9]+') THEN TRY_CAST(trim(cell_no) AS INTEGER) END AS cellid
          FROM mr_samples WHERE year = 2018 AND month = 8 AND day = 1 AND hour = 11) m
          ON m.enb_id = r.enbid AND m.cellid = r.cellid
        GROUP BY r.file, r.row_no, r.enbid, r.cellid""",
})

_REQ_ATTRS = f"""
  SELECT r.file, r.row_no, r.province, r.city, r.enbid, r.cellid, c.cellname, c.freq_id, c.lng, c.lat,
         c.scene, c.indoor, c.enbid IS NOT NULL AS cell_found
  FROM ({_REQUESTS}) r
  LEFT JOIN (SELECT DISTINCT * FROM ({_CELLS})) c ON r.enbid = c.enbid AND r.cellid = c.cellid
"""

ORACLE_SQL.update({
    "requests_with_attributes": _REQ_ATTRS,
    "neighbor_flags": f"""
        SELECT a.file, a.row_no, a.enbid, a.cellid, a.cellname, a.freq_id, a.lng, a.lat, a.scene, a.indoor,
               CAST(count(p.nb_enbid) AS INTEGER) AS n_neighbors,
               coalesce(bool_or(p.nb_high_load), false) AS any_high_load,
               NOT coalesce(bool_or(p.nb_high_load AND p.distance_m = 0 AND p.nb_freq_id = a.freq_id), false)
                 AS can_add_carrier
        FROM ({_REQ_ATTRS}) a
        LEFT JOIN ({_pairs(_REQUEST_SOURCES, rounded=True)}) p
          ON a.enbid = p.enbid AND a.cellid = p.cellid AND a.lng = p.lng AND a.lat = p.lat
        GROUP BY ALL""",
})

# One row per cell and day of the daily counters, non-finite measures as null.
_CELL_DAYS = """
  SELECT enbid, cellid, stat_date, max(up) AS up, max(down) AS down, max(prb) AS prb,
         bool_or(coalesce(up > 20 AND down > 80 AND prb > 7, false)) AS is_high
  FROM (SELECT enbid, cellid, stat_date,
               CASE WHEN isfinite(pdcp_up_flow) THEN pdcp_up_flow END AS up,
               CASE WHEN isfinite(pdcp_down_flow) THEN pdcp_down_flow END AS down,
               CASE WHEN isfinite(prb_percent) THEN prb_percent END AS prb
        FROM cell_load_daily)
  GROUP BY ALL
"""

# The remedy of a stored result: its JSON string, or the first one of its list.
_REMEDY = """
  CASE WHEN json_valid(result) THEN
    CASE WHEN json_type(result) = 'VARCHAR' THEN split_part(result ->> '$', '[', 1)
         WHEN json_type(result) = 'ARRAY' AND json_type(result, '$[0]') = 'VARCHAR'
           THEN split_part(result ->> '$[0]', '[', 1) END END
"""


def _metres(a: str, b: str) -> str:
    """Haversine distance between the lng and lat of two table aliases."""
    return (f"2 * 6371393 * asin(sqrt(pow(sin(radians({b}.lat - {a}.lat) / 2), 2) + cos(radians({a}.lat)) "
            f"* cos(radians({b}.lat)) * pow(sin(radians({b}.lng - {a}.lng) / 2), 2)))")


ORACLE_SQL.update({
    "cell_load_trend": f"""
        WITH d AS ({_CELL_DAYS}),
        run AS (SELECT d.*, (SELECT max(x.day) FROM (SELECT CAST(unnest(generate_series(DATE '2018-06-30', d.stat_date, INTERVAL 1 DAY)) AS DATE) AS day) x
                             WHERE NOT EXISTS (SELECT 1 FROM d h WHERE h.enbid = d.enbid AND h.cellid = d.cellid
                                               AND h.stat_date = x.day AND h.is_high)) AS last_calm FROM d)
        SELECT r.enbid, r.cellid, b.freq_id, r.stat_date, r.up AS pdcp_up_flow, r.down AS pdcp_down_flow,
               r.prb AS prb_percent, r.up - y.up AS up_change, r.down - y.down AS down_change, r.prb - y.prb AS prb_change,
               r.is_high, CAST(r.stat_date - r.last_calm AS INTEGER) AS high_days
        FROM run r
        LEFT JOIN d y ON y.enbid = r.enbid AND y.cellid = r.cellid AND y.stat_date = r.stat_date - 1
        LEFT JOIN (SELECT DISTINCT enbid, cellid, freq_id FROM cells) b ON b.enbid = r.enbid AND b.cellid = r.cellid""",
    "load_after_diagnosis": f"""
        WITH d AS ({_CELL_DAYS}),
        g AS (SELECT DISTINCT enbid, cellid, finish_time, {_REMEDY} AS remedy FROM diagnosis_history),
        s AS (SELECT g.*, count(*) FILTER (gap < 0) AS nb, count(*) FILTER (gap < 0 AND is_high) AS hb,
                     count(*) FILTER (gap > 0) AS na, count(*) FILTER (gap > 0 AND is_high) AS ha
              FROM (SELECT g.*, d.is_high, d.stat_date - CAST(g.finish_time AS DATE) AS gap
                    FROM g JOIN d ON d.enbid = g.enbid AND d.cellid = g.cellid) g
              WHERE abs(gap) <= 7 GROUP BY ALL)
        SELECT remedy, count(*) AS n_diagnoses, sum(hb) / sum(nb) AS high_before, sum(ha) / sum(na) AS high_after
        FROM (SELECT enbid, cellid, finish_time, remedy, sum(nb) AS nb, sum(hb) AS hb, sum(na) AS na, sum(ha) AS ha
              FROM s GROUP BY ALL)
        WHERE nb > 0 AND na > 0 GROUP BY remedy""",
    "load_balance_targets": f"""
        WITH l AS (SELECT enbid, cellid, bool_or({_HIGH}) AS high, max(prb_percent) AS prb FROM ({_LOAD}) GROUP BY ALL),
        p AS (SELECT DISTINCT enbid, cellid, lng, lat FROM ({_CELLS}) WHERE lng IS NOT NULL AND lat IS NOT NULL),
        t AS (SELECT s.enbid, s.cellid, n.enbid AS nb_enbid, n.cellid AS nb_cellid, min({_metres("s", "n")}) AS distance_m,
                     any_value(f.prb) AS prb_percent
              FROM p s JOIN l h ON h.enbid = s.enbid AND h.cellid = s.cellid AND h.high
              JOIN p n ON n.enbid <> s.enbid
              JOIN l f ON f.enbid = n.enbid AND f.cellid = n.cellid AND NOT f.high AND f.prb IS NOT NULL
              GROUP BY ALL HAVING min({_metres("s", "n")}) < 300)
        SELECT l.enbid, l.cellid,
               CAST(CASE WHEN t.nb_enbid IS NULL THEN 0 ELSE row_number() OVER (
                 PARTITION BY l.enbid, l.cellid ORDER BY t.prb_percent, distance_m, nb_enbid, nb_cellid) END AS INTEGER) AS target_rank,
               nb_enbid, nb_cellid, distance_m, t.prb_percent
        FROM l LEFT JOIN t ON t.enbid = l.enbid AND t.cellid = l.cellid WHERE l.high""",
    "cell_busy_hours": """
        WITH s AS (SELECT enb_id AS enbid, TRY_CAST(trim(cell_no) AS INTEGER) AS cellid, CAST(start_time AS DATE) AS stat_date,
                          CAST(hour(start_time) AS INTEGER) AS h,
                          (year, month, day, hour) IS DISTINCT FROM
                          (year(start_time), month(start_time), day(start_time), hour(start_time)) AS late
                   FROM mr_samples WHERE enb_id IS NOT NULL AND regexp_full_match(trim(cell_no), '[+-]?[0-9]+')),
        c AS (SELECT enbid, cellid, stat_date, h, count(*) AS n, count(*) FILTER (late) AS late FROM s GROUP BY ALL)
        SELECT enbid, cellid, stat_date, first(h ORDER BY n DESC, h) AS busy_hour, max(n) AS n_busy,
               CAST(sum(n) AS BIGINT) AS n_day, CAST(sum(late) AS BIGINT) AS n_late
        FROM c GROUP BY enbid, cellid, stat_date""",
    "busy_cell_recurrence_by_city": f"""
        WITH r AS (SELECT DISTINCT nullif(trim(q.city, ' '), '') AS city, q.enbid, q.cellid, u.uploaded_at
                   FROM ({_REQUESTS}) q JOIN request_rows u ON u.file = q.file AND u.row_no = q.row_no
                   WHERE q.enbid IS NOT NULL AND q.cellid IS NOT NULL),
        c AS (SELECT city, enbid, cellid, bool_or(EXISTS (
                SELECT 1 FROM diagnosis_history h
                WHERE h.enbid = r.enbid AND h.cellid = r.cellid AND h.finish_time < r.uploaded_at)) AS again
              FROM r GROUP BY ALL)
        SELECT city, count(*) AS n_cells, count(*) FILTER (again) AS n_repeat_cells,
               count(*) FILTER (again) / count(*) AS repeat_share FROM c GROUP BY city""",
})

ORACLE_SQL["overshooting_cells"] = f"""
    WITH p AS (SELECT DISTINCT enbid, lng, lat FROM ({_CELLS}) WHERE lng IS NOT NULL AND lat IS NOT NULL),
    s AS (SELECT row_number() OVER () AS id, enb_id AS enbid, TRY_CAST(trim(cell_no) AS INTEGER) AS cellid,
                 longitude AS lng, latitude AS lat
          FROM mr_samples WHERE regexp_full_match(trim(cell_no), '[+-]?[0-9]+')
            AND isfinite(longitude) AND longitude > 10 AND isfinite(latitude)),
    d AS (SELECT s.id, s.enbid, s.cellid, min({_metres("s", "p")}) FILTER (p.enbid = s.enbid) AS own,
                 min({_metres("s", "p")}) FILTER (p.enbid <> s.enbid) AS other
          FROM s CROSS JOIN p GROUP BY ALL)
    SELECT enbid, cellid, count(*) AS n_samples, count(*) FILTER (other < own - 0.001) AS n_overshot,
           median(own) AS median_m
    FROM d WHERE own IS NOT NULL AND cellid IS NOT NULL GROUP BY enbid, cellid"""

_HISTORY_ORDER = ", ".join(f"{c} NULLS FIRST" for c in (
    "finish_time", "row_index", "city", "enbid", "cellid", "cellname", "freq_id", "lng", "lat", "scene", "indoor",
    "result", "n_cell"))
_NAMES = "['province', 'city', 'enbid', 'cellid', 'cellname']"
_DECIMAL = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'"


def _value(name: str) -> str:
    """An upload row's value under a header name; null if the file lacks it."""
    return f"CASE WHEN list_contains(header, '{name}') THEN \"values\"[list_position(header, '{name}')] END"


def _noted(name: str) -> str:
    """The value with the note that its error gets."""
    v = _value(name)
    return f"""CASE WHEN NOT list_contains(header, '{name}') THEN NULL
                    WHEN coalesce(trim({v}, ' '), '') = '' THEN '(该值不能为空！)'
                    WHEN NOT regexp_full_match(trim({v}, ' '), {_DECIMAL}) THEN {v} || ' (不合法数据类型！)'
                    ELSE {v} END AS {name}_text"""


def _blank(name: str) -> str:
    return f"CASE WHEN coalesce(trim({_value(name)}, ' '), '') = '' THEN '{name}' END"


def _printable(name: str) -> str:
    return rf"coalesce(regexp_replace({name}, '[\x00-\x08\x0B\x0C\x0E-\x1F]', '?', 'g'), 'NULL') AS {name}"


_FILES = f"""
  SELECT file, n_rows, list_filter({_NAMES}, lambda c: NOT list_contains(header, c)) AS missing
  FROM (SELECT file, count(*) AS n_rows, any_value(header) AS header FROM request_rows GROUP BY file)
"""

ORACLE_SQL.update({
    "requested_samples": f"""
        SELECT * FROM ({ORACLE_SQL["scan_mr_period"]}) m
        WHERE EXISTS (SELECT 1 FROM ({_REQUESTS}) r WHERE r.enbid = m.enbid AND r.cellid = m.cellid)""",
    "request_point_sets": f"""
        SELECT r.file, r.row_no, r.enbid, r.cellid, count(m.enbid) AS n_samples,
               coalesce(list({{'lng': m.lng, 'lat': m.lat}} ORDER BY m.lng, m.lat) FILTER (m.enbid IS NOT NULL), []) AS points
        FROM ({_REQUESTS}) r LEFT JOIN ({ORACLE_SQL["scan_mr_period"]}) m ON m.enbid = r.enbid AND m.cellid = r.cellid
        GROUP BY ALL""",
    "history_in_scope": """
        SELECT * FROM diagnosis_history
        WHERE city = (SELECT min(city) FROM diagnosis_history) OR enbid || '_' || cellid = '560000_49'""",
    "history_batches": f"""
        WITH p AS (SELECT *, row_number() OVER (ORDER BY {_HISTORY_ORDER}) - 1 AS position, count(*) OVER () AS n
                   FROM diagnosis_history),
        s AS (SELECT *, CASE WHEN n <= 10000 THEN n WHEN n <= 100009 THEN 1000 ELSE 10000 END AS size FROM p)
        SELECT position, CAST(position // size AS INTEGER) AS batch_id, least((position // size + 1) * size, n) AS delivered,
               finish_time, row_index, enbid, cellid FROM s""",
    "history_search_page": f"""
        SELECT * FROM diagnosis_history
        WHERE (starts_with(CAST(enbid AS VARCHAR), '56') OR coalesce(starts_with(lower(cellname), '56'), false))
          AND finish_time > TIMESTAMP '2018-07-01 00:00:00' AND finish_time < TIMESTAMP '2018-09-01 00:00:00'
          AND city IS NOT NULL AND indoor = '否'
        ORDER BY {_HISTORY_ORDER} LIMIT 100 OFFSET 200""",
    "history_neighbor_rows": r"""
        SELECT finish_time, row_index, enbid, cellid, CAST(n ->> 'enbid' AS INTEGER) AS nb_enbid,
               CAST(n ->> 'cellid' AS INTEGER) AS nb_cellid, CAST(n ->> 'freqID' AS INTEGER) AS nb_freq_id,
               CAST(replace(n ->> '距离', '米', '') AS DOUBLE) AS distance_m,
               CAST(n ->> '是否高负荷' AS BOOLEAN) AS is_high_load,
               CAST(n ->> '同站点是否可扩载频' AS BOOLEAN) AS can_add_carrier,
               CAST(n ->> 'prb_percent' AS DOUBLE) AS prb_percent
        FROM (SELECT finish_time, row_index, enbid, cellid,
                     unnest(CAST(regexp_replace(n_cell, ':\s*NaN', ': null', 'g') AS JSON[])) AS n FROM diagnosis_history)""",
    "sanitize_export_text": f"""
        SELECT finish_time, row_index, {", ".join(map(_printable, ("city", "cellname", "scene", "indoor", "result", "n_cell")))}
        FROM diagnosis_history""",
    "validate_request_files": f"""
        SELECT f.file, f.n_rows, f.missing, count(b.file) AS n_errors,
               coalesce(list(b.row_no ORDER BY b.row_no) FILTER (b.file IS NOT NULL), []) AS error_rows,
               CAST(len(f.missing) > 0 OR count(b.file) > 0 AS INTEGER) AS status
        FROM ({_FILES}) f LEFT JOIN ({_BAD_VALUES}) b ON b.file = f.file GROUP BY f.file, f.n_rows, f.missing""",
    "request_missing_columns": f"SELECT file, missing FROM ({_FILES}) WHERE len(missing) > 0",
    "request_annotated_errors": f"""
        SELECT file, row_no, {_noted("enbid")}, {_noted("cellid")} FROM request_rows
        WHERE file IN (SELECT file FROM ({_BAD_VALUES}))""",
    "request_valid_rows": f"""
        SELECT file, row_no, CAST(trim({_value("enbid")}, ' ') AS DOUBLE) AS enbid,
               CAST(trim({_value("cellid")}, ' ') AS DOUBLE) AS cellid
        FROM request_rows WHERE regexp_full_match(trim({_value("enbid")}, ' '), {_DECIMAL})
                            AND regexp_full_match(trim({_value("cellid")}, ' '), {_DECIMAL})""",
    "request_null_rows": f"""
        SELECT * FROM (
          SELECT file, row_no, list_filter([{", ".join(map(_blank, ("province", "city", "enbid", "cellid")))}],
                                           lambda c: c IS NOT NULL) AS empty_columns FROM request_rows)
        WHERE len(empty_columns) > 0""",
    "co_sited_carrier_blocks": f"""
        SELECT a.file, a.row_no, a.enbid, a.cellid, a.freq_id, p.nb_enbid, p.nb_cellid
        FROM ({_REQ_ATTRS}) a JOIN ({_pairs(_REQUEST_SOURCES, rounded=True)}) p
          ON a.enbid = p.enbid AND a.cellid = p.cellid AND a.lng = p.lng AND a.lat = p.lat
        WHERE p.nb_high_load AND p.distance_m = 0 AND p.nb_freq_id = a.freq_id""",
    "drilldown_verdicts": f"""
        SELECT * EXCLUDE (high, blocked),
               CASE WHEN NOT high THEN 'LOAD_BALANCE' WHEN NOT blocked THEN 'ADD_CARRIER'
                    WHEN indoor = '是' THEN 'INDOOR_SYSTEM' WHEN freq_id = 5 THEN 'SITE_800M'
                    ELSE 'SITE_NOT_800M' END AS verdict
        FROM (SELECT a.file, a.row_no, a.enbid, a.cellid, a.cellname, a.freq_id, a.lng, a.lat, a.scene, a.indoor,
                     coalesce(bool_or(p.nb_high_load), false) AS high,
                     coalesce(bool_or(p.nb_high_load AND p.distance_m = 0 AND p.nb_freq_id = a.freq_id), false) AS blocked
              FROM ({_REQ_ATTRS}) a LEFT JOIN ({_pairs(_REQUEST_SOURCES, rounded=False)}) p
                ON a.enbid = p.enbid AND a.cellid = p.cellid AND a.lng = p.lng AND a.lat = p.lat
              GROUP BY ALL)""",
    "neighbor_lists": f"""
        SELECT a.file, a.row_no, a.enbid, a.cellid, a.cellname, a.freq_id, a.lng, a.lat, a.scene, a.indoor,
               coalesce(list(n ORDER BY n.distance_m, n.nb_enbid, n.nb_cellid, n.nb_cellname NULLS FIRST, n.nb_freq_id NULLS FIRST,
                             n.nb_lng, n.nb_lat, n.is_high_load) FILTER (n IS NOT NULL), []) AS neighbors
        FROM (SELECT a.*, CASE WHEN p.nb_enbid IS NOT NULL THEN {{
                'nb_enbid': p.nb_enbid, 'nb_cellid': p.nb_cellid, 'nb_cellname': p.nb_cellname, 'nb_freq_id': p.nb_freq_id,
                'nb_lng': p.nb_lng, 'nb_lat': p.nb_lat, 'distance_m': p.distance_m,
                'distance_label': printf('%d.%d米', (CAST(floor(p.distance_m * 100 + 0.5) AS BIGINT) + 5) // 100,
                                         (CAST(floor(p.distance_m * 100 + 0.5) AS BIGINT) + 5) // 10 % 10),
                'is_high_load': p.nb_high_load,
                'can_add_carrier': CASE WHEN p.nb_high_load
                  THEN NOT coalesce(p.distance_m = 0 AND p.nb_freq_id = a.freq_id, false) END}} END AS n
              FROM ({_REQ_ATTRS}) a LEFT JOIN ({_pairs(_REQUEST_SOURCES, rounded=True)}) p
                ON a.enbid = p.enbid AND a.cellid = p.cellid AND a.lng = p.lng AND a.lat = p.lat) a
        GROUP BY ALL""",
    "export_text_with_links": """
        SELECT page_id, """ + ", ".join(f"""
               regexp_replace(regexp_replace(coalesce({c}, 'NULL'), '[\\x00-\\x08\\x0B\\x0C\\x0E-\\x1F]', '?', 'g'),
                              '(?i)https?://[^\\n]+', '=HYPERLINK("\\0")', 'g') AS {c}""" for c in ("url", "html")) + """
        FROM pages""",
    "traffic_map_tiles": f"""
        WITH high AS (SELECT DISTINCT enbid, cellid FROM ({_LOAD}) WHERE {_HIGH}),
        located AS (
          SELECT enb_id AS enbid, TRY_CAST(cell_no AS INTEGER) AS cellid, longitude AS lng, radians(latitude) AS lat
          FROM mr_samples
          WHERE enb_id IS NOT NULL AND TRY_CAST(cell_no AS INTEGER) IS NOT NULL
            AND longitude > 10 AND longitude < 180 AND latitude BETWEEN -85 AND 85),
        cells AS (
          SELECT CAST(zoom AS INTEGER) AS zoom, CAST(floor(2 ** zoom * (lng + 180) / 360) AS INTEGER) AS x,
                 CAST(floor(2 ** zoom * (1 - asinh(tan(lat)) / pi()) / 2) AS INTEGER) AS y, enbid, cellid, count(*) AS n
          FROM located, range(10, 18) t(zoom) GROUP BY ALL)
        SELECT zoom, x, y, CAST(sum(n) AS BIGINT) AS n_samples,
               CAST(coalesce(sum(n) FILTER (high.enbid IS NOT NULL), 0) AS BIGINT) AS n_high,
               first(cells.enbid ORDER BY n DESC, cells.enbid, cells.cellid) AS top_enbid,
               first(cells.cellid ORDER BY n DESC, cells.enbid, cells.cellid) AS top_cellid
        FROM cells LEFT JOIN high USING (enbid, cellid) GROUP BY zoom, x, y""",
})
