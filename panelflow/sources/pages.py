"""Raw API pages: classification, the paging cutoff and record unnesting.

A page body is parsed into a VARIANT (``try_parse_json``) and every
check reads that value JVM-side; no Python touches a body. Pages are
reduced to small classified rows before anything is shuffled, and the
cutoff of a request is found by aggregation (first bad page, first
terminal page, first missing page number), so no request is ever gathered
into one task and a request with many pages is no harder than one with few.

The paging loop being reproduced: read pages 1, 2, ... of a request; stop
at the first page that is absent or not ``ok``; stop after a kept page whose
number reaches that page's own announced page count. A request whose first
non-ok page is ``malformed`` fails and lands nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")

PAGE_STATUSES = ("ok", "http_error", "empty", "malformed", "api_error", "no_page_count")


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add ``_v``: the body as VARIANT, null when it is not JSON.

    The parser ignores what follows a value. So the body is parsed as the first
    of two elements, and text after it makes the second one go missing.
    """
    pair = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), "body", F.lit(',"end"]'))), "$", "array<variant>")
    return pages.withColumn("_v", F.when(F.size(pair) == 2, pair[0]))


def _class_columns() -> list:
    v = F.col("_v")
    whole = F.try_variant_get(v, "$", "array<variant>")
    as_obj = F.try_variant_get(v, "$", "map<string,variant>")
    kind = F.schema_of_variant(v)
    is_empty = (F.is_variant_null(v)
                | (F.size(whole) == 0)
                | (F.size(as_obj) == 0)
                | ((kind == "STRING") & (F.try_variant_get(v, "$", "string") == "")))
    first = F.try_variant_get(v, "$[0]", "map<string,variant>")
    pages_v = F.try_variant_get(v, "$[0].pages", "variant")
    pages_int = F.when(F.schema_of_variant(pages_v).isin(*_INTEGER_TYPES),
                       F.try_variant_get(v, "$[0].pages", "int"))
    records = F.try_variant_get(v, "$[1]", "array<variant>")
    status = (F.when(F.col("status") != 200, F.lit("http_error"))
              .when(v.isNotNull() & is_empty, F.lit("empty"))
              .when(v.isNull() | whole.isNull() | first.isNull(), F.lit("malformed"))
              .when(F.map_contains_key(first, "message"), F.lit("api_error"))
              .when(~F.map_contains_key(first, "pages"), F.lit("no_page_count"))
              .when(pages_int.isNull() | records.isNull(), F.lit("malformed"))
              .otherwise(F.lit("ok")))
    total_v = F.try_variant_get(v, "$[0].total", "variant")
    total_int = F.when(F.schema_of_variant(total_v).isin(*_INTEGER_TYPES),
                       F.try_variant_get(v, "$[0].total", "int"))
    return [status.alias("page_status"), pages_int.alias("pages"),
            F.when(status == "ok", F.size(records)).alias("n_records"),
            total_int.alias("total")]


def one_of_each_page(classes: DataFrame) -> DataFrame:
    return classes.select("fetch_id", "page", "page_status", "pages", "n_records", "total").dropDuplicates(["fetch_id", "page"])


def classify_pages(pages: DataFrame) -> DataFrame:
    """One row per distinct ``(fetch_id, page)``: ``page_status``, ``pages``, ``n_records``, ``total``.

    Identical repeated page rows are copies; they are classified first (a
    narrow step) and the small classified rows are then de-duplicated.
    """
    parsed = parse_pages(pages.select("fetch_id", "page", "status", "body"))
    return one_of_each_page(parsed.select("fetch_id", "page", *_class_columns()))


def page_cutoff(classes: DataFrame) -> DataFrame:
    """Per request: kept leading pages and why the paging loop stopped.

    Columns: ``fetch_id, pages_kept, end_reason, failed`` plus helper
    counts (``pages_present``, ``records_kept``, ``pages_announced``,
    ``total_announced``, ``count_changed``) used by completeness reporting.
    """
    c = classes.where(F.col("page") >= 1)
    ok = F.col("page_status") == "ok"
    terminal = ok & (F.col("page") >= F.col("pages"))
    # Page numbers whose successor is absent: the first gap is the smallest of them + 1.
    nxt = c.select("fetch_id", (F.col("page") - 1).alias("page"), F.lit(True).alias("_has_next"))
    gaps = c.join(nxt.hint("merge"), ["fetch_id", "page"], "left")
    first_pages = F.when(F.col("page") == 1, F.col("pages"))
    per_req = gaps.groupBy("fetch_id").agg(
        F.min(F.when(~ok, F.col("page"))).alias("_bad"),
        F.min_by("page_status", F.when(~ok, F.col("page"))).alias("_bad_status"),
        F.min(F.when(terminal, F.col("page"))).alias("_term"),
        F.min(F.when(F.col("_has_next").isNull(), F.col("page") + 1)).alias("_gap_after"),
        F.max(F.col("page") == 1).alias("_has_first"),
        F.count(F.lit(1)).alias("pages_present"),
        F.max(first_pages).alias("pages_announced"),
        F.max(F.when(F.col("page") == 1, F.col("total"))).alias("total_announced"),
        F.min("pages").alias("_min_pages"),
        F.max("pages").alias("_max_pages"),
    )
    first_missing = F.when(F.col("_has_first"), F.col("_gap_after")).otherwise(F.lit(1))
    term_wins = (F.col("_term").isNotNull()
                 & (F.col("_bad").isNull() | (F.col("_term") < F.col("_bad")))
                 & (F.col("_term") < first_missing))
    bad_wins = F.col("_bad").isNotNull() & (F.col("_bad") < first_missing)
    kept = (F.when(term_wins, F.col("_term"))
            .when(bad_wins, F.col("_bad") - 1)
            .otherwise(first_missing - 1))
    reason = (F.when(term_wins, F.lit("complete"))
              .when(bad_wins, F.col("_bad_status"))
              .otherwise(F.lit("missing")))
    changed = ((F.col("_min_pages") != F.col("pages_announced"))
               | (F.col("_max_pages") != F.col("pages_announced")))
    return per_req.select(
        "fetch_id", kept.cast("int").alias("pages_kept"), reason.alias("end_reason"),
        (reason == "malformed").alias("failed"),
        F.col("pages_present").cast("int"), F.col("pages_announced"), F.col("total_announced"),
        F.when(F.col("pages_announced").isNull(), F.lit(False)).otherwise(changed).alias("count_changed"))


def with_place(pages: DataFrame) -> DataFrame:
    """Pages with ``_place``, which tells the copies of a page apart: it stands for the row's place in its Parquet file.

    Pages that do not come straight from Parquet files are stored first.
    """
    if "_place" in pages.columns:
        return pages
    place = F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("_place")
    try:
        return pages.select("*", place)
    except AnalysisException as error:
        if error.getCondition() not in ("UNRESOLVED_COLUMN.WITH_SUGGESTION", "UNRESOLVED_COLUMN.WITHOUT_SUGGESTION", "FIELD_NOT_FOUND"):
            raise
        return materialize(pages).select("*", place)


def copied_pages(pages: DataFrame) -> DataFrame:
    """``fetch_id, _copies`` of requests with repeated pages: for each such page, the place of the copy that counts."""
    copied = (pages.groupBy("fetch_id", "page").agg(F.count(F.lit(1)).alias("_rows"), F.min("_place").alias("_first"))
              .where("_rows > 1"))
    return copied.groupBy("fetch_id").agg(F.map_from_entries(F.collect_list(F.struct("page", "_first"))).alias("_copies"))


def kept_only(records: DataFrame, cutoff: DataFrame, copies: DataFrame) -> DataFrame:
    """Of records of any pages, those that the paging loop keeps, for non-failed requests, each once.

    A repeated page counts once, by its place, so no record takes part in a
    de-duplication. Columns of ``cutoff`` beyond its own go to the records.
    Page files compress so well that their size says little about the number of
    records. So the joins are merge joins: nothing is broadcast on such a size.
    """
    own = ("end_reason", "failed", "pages_present", "pages_announced", "total_announced", "count_changed")
    keep = cutoff.where(~F.col("failed") & (F.col("pages_kept") > 0)).drop(*own).join(copies.hint("merge"), "fetch_id", "left")
    counts = F.coalesce(F.element_at("_copies", F.col("page")), F.col("_place"))
    return (records.join(keep.hint("merge"), "fetch_id")
            .where((F.col("page") >= 1) & (F.col("page") <= F.col("pages_kept")) & (F.col("_place") == counts))
            .drop("pages_kept", "_copies", "_place"))


def _record_columns() -> list:
    """The fields of a record that later steps read, ``record`` as text, and what fault checks need."""
    r = F.col("_rec")
    return [
        F.try_variant_get(r, "$.indicator.id", "string").alias("indicator_id"),
        F.try_variant_get(r, "$.country.value", "string").alias("country_name"),
        F.try_variant_get(r, "$.countryiso3code", "string").alias("countryiso3code"),
        F.try_variant_get(r, "$.date", "string").alias("date"),
        F.try_variant_get(r, "$.value", "double").alias("value"),
        F.to_json(r).alias("record"),
        F.map_keys(F.try_variant_get(r, "$", "map<string,variant>")).alias("_keys"),
        F.is_variant_null(F.try_variant_get(r, "$.country", "variant")).alias("_country_null"),
    ]


def unnest_records(pages: DataFrame) -> DataFrame:
    """One row per element of each page's record list, with the fields later steps read.

    This comes before any join, so that no body is ever sorted or shuffled.
    """
    recs = F.try_variant_get(F.try_parse_json(F.col("body")), "$[1]", "array<variant>")
    return (with_place(pages).select("fetch_id", "page", "_place", F.posexplode(recs).alias("pos", "_rec"))
            .select("fetch_id", "page", "_place", "pos", *_record_columns()))


PAGE_COLUMNS = ("page_status", "pages", "n_records", "total", "_place")


def classified_records(pages: DataFrame) -> DataFrame:
    """Records as by ``unnest_records`` with their page's class, from one parse of each body.

    A page without records has one row, whose ``pos`` is null. For jobs that
    write: store the result, then take classes, copies and records from it.
    """
    recs = F.try_variant_get("_v", "$[1]", "array<variant>")
    classed = parse_pages(with_place(pages)).select("fetch_id", "page", "_place", *_class_columns(), recs.alias("_recs"))
    return (classed.select("fetch_id", "page", *PAGE_COLUMNS, F.posexplode_outer("_recs").alias("pos", "_rec"))
            .select("fetch_id", "page", *PAGE_COLUMNS, "pos", *_record_columns()))


def pages_of(records: DataFrame) -> DataFrame:
    """The pages of stored ``classified_records``, copies included, with their classes."""
    return records.where("coalesce(pos, 0) = 0").select("fetch_id", "page", *PAGE_COLUMNS)


def page_records(fetch_log: DataFrame, pages: DataFrame) -> DataFrame:
    """Records of every kept page of every non-failed request, with the request's run date."""
    pages = with_place(pages)
    run_dates = fetch_log.select("fetch_id", "run_date").hint("merge")
    cutoff = page_cutoff(classify_pages(pages)).join(run_dates, "fetch_id", "left")
    recs = unnest_records(pages).select(
        "fetch_id", "page", "_place", "pos", "indicator_id", "country_name", "countryiso3code", "date", "value")
    return kept_only(recs, cutoff, copied_pages(pages)).select(
        "fetch_id", "run_date", "page", "pos", "indicator_id", "country_name",
        "countryiso3code", "date", "value")


def fetch_completeness(pages: DataFrame) -> DataFrame:
    """Per request: announced vs kept pages and records, and whether the page count changed."""
    classes = classify_pages(pages)
    cutoff = page_cutoff(classes)
    kept_counts = (classes.join(cutoff.select("fetch_id", "pages_kept", "failed"), "fetch_id")
                   .where(~F.col("failed") & (F.col("page") >= 1) & (F.col("page") <= F.col("pages_kept")))
                   .groupBy("fetch_id").agg(F.sum("n_records").alias("_recs")))
    out = cutoff.join(kept_counts, "fetch_id", "left")
    records_kept = F.when(F.col("failed"), F.lit(0)).otherwise(F.coalesce(F.col("_recs"), F.lit(0)))
    return out.select(
        "fetch_id", "pages_announced", "total_announced", "pages_present", "pages_kept",
        records_kept.cast("bigint").alias("records_kept"),
        F.coalesce(records_kept == F.col("total_announced"), F.lit(False)).alias("complete"),
        "count_changed")


def raw_record_faults(pages: DataFrame, expected_keys) -> DataFrame:
    """Records of kept pages with a missing value key, a null country or unexpected keys."""
    pages = with_place(pages)
    cutoff = page_cutoff(classify_pages(pages))
    recs = unnest_records(pages)
    keys = F.coalesce(F.col("_keys"), F.array().cast("array<string>"))
    allowed = F.array(*[F.lit(k) for k in expected_keys])
    faults = F.array_compact(F.array(
        F.when(~F.array_contains(keys, "value"), F.lit("no_value_key")),
        F.when(~F.array_contains(keys, "country") | F.col("_country_null"), F.lit("null_country")),
        F.when(F.size(F.array_except(keys, allowed)) > 0, F.lit("extra_key"))))
    found = recs.select("fetch_id", "page", "_place", "pos", faults.alias("_faults")).where(F.size("_faults") > 0)
    return kept_only(found, cutoff, copied_pages(pages)).select("fetch_id", "page", "pos", F.explode("_faults").alias("fault"))


# DuckDB statements stating the same results. The cutoff is stated as an
# explicit page-by-page walk (a recursive CTE), independently of the
# aggregation used above.

_PAGE_CLASS_SQL = """
pj AS (SELECT DISTINCT fetch_id, page, status, body,
              CASE WHEN json_valid(body) THEN body END AS j FROM api_pages),
pk AS (SELECT *, json_type(j) AS t, json_type(j, '$[0]') AS t0,
              CASE WHEN json_type(j, '$[0]') = 'OBJECT' THEN json_keys(j, '$[0]') END AS k0,
              CASE WHEN json_type(j, '$[0].pages') IN ('BIGINT', 'UBIGINT')
                   THEN TRY_CAST(json_extract_string(j, '$[0].pages') AS INTEGER) END AS pages,
              CASE WHEN json_type(j, '$[0].total') IN ('BIGINT', 'UBIGINT')
                   THEN TRY_CAST(json_extract_string(j, '$[0].total') AS INTEGER) END AS total
       FROM pj),
cls AS (
  SELECT fetch_id, page,
    CASE WHEN status <> 200 THEN 'http_error'
         WHEN t = 'NULL' OR (t = 'ARRAY' AND json_array_length(j) = 0)
              OR (t = 'OBJECT' AND len(json_keys(j)) = 0)
              OR (t = 'VARCHAR' AND json_extract_string(j, '$') = '') THEN 'empty'
         WHEN j IS NULL OR t <> 'ARRAY' OR t0 IS DISTINCT FROM 'OBJECT' THEN 'malformed'
         WHEN list_contains(k0, 'message') THEN 'api_error'
         WHEN NOT list_contains(k0, 'pages') THEN 'no_page_count'
         WHEN pages IS NULL OR json_type(j, '$[1]') IS DISTINCT FROM 'ARRAY' THEN 'malformed'
         ELSE 'ok' END AS page_status,
    pages, total,
    CASE WHEN json_type(j, '$[1]') = 'ARRAY' THEN json_array_length(j, '$[1]')::INTEGER END AS n
  FROM pk)
"""

PAGE_STATUS_SQL = "WITH " + _PAGE_CLASS_SQL + """
SELECT fetch_id, page, page_status, pages,
       CASE WHEN page_status = 'ok' THEN n END AS n_records
FROM cls
"""

_WALK_SQL = _PAGE_CLASS_SQL + """,
req AS (SELECT DISTINCT fetch_id FROM api_pages),
walk AS (
  SELECT r.fetch_id, 1 AS page, c.page_status, c.pages FROM req r
  LEFT JOIN cls c ON c.fetch_id = r.fetch_id AND c.page = 1
  UNION ALL
  SELECT w.fetch_id, w.page + 1, c.page_status, c.pages FROM walk w
  LEFT JOIN cls c ON c.fetch_id = w.fetch_id AND c.page = w.page + 1
  WHERE w.page_status = 'ok' AND w.page < w.pages),
cut AS (
  SELECT fetch_id, count(*) FILTER (WHERE page_status = 'ok')::INTEGER AS pages_kept,
         coalesce(CASE arg_max(coalesce(page_status, '-'), page) WHEN 'ok' THEN 'complete'
                  WHEN '-' THEN 'missing' ELSE arg_max(page_status, page) END, 'missing') AS end_reason
  FROM walk GROUP BY fetch_id)
"""

PAGE_CUTOFF_SQL = "WITH RECURSIVE " + _WALK_SQL + """
SELECT fetch_id, pages_kept, end_reason, end_reason = 'malformed' AS failed FROM cut
"""

_KEPT_RECORDS_SQL = _WALK_SQL + """,
kept AS (SELECT DISTINCT p.fetch_id, p.page, p.body FROM api_pages p JOIN cut c USING (fetch_id)
         WHERE c.end_reason <> 'malformed' AND p.page BETWEEN 1 AND c.pages_kept),
recs AS (SELECT fetch_id, page, pos::INTEGER AS pos, json_extract(body, '$[1][' || pos || ']') AS rec
         FROM (SELECT *, unnest(range(json_array_length(body, '$[1]')::BIGINT)) AS pos FROM kept))
"""

PAGE_RECORDS_SQL = "WITH RECURSIVE " + _KEPT_RECORDS_SQL + """
SELECT r.fetch_id, f.run_date, r.page, r.pos,
       json_extract_string(rec, '$.indicator.id') AS indicator_id,
       json_extract_string(rec, '$.country.value') AS country_name,
       json_extract_string(rec, '$.countryiso3code') AS countryiso3code,
       json_extract_string(rec, '$.date') AS date,
       TRY_CAST(json_extract_string(rec, '$.value') AS DOUBLE) AS value
FROM recs r LEFT JOIN fetch_log f USING (fetch_id)
"""

FETCH_COMPLETENESS_SQL = "WITH RECURSIVE " + _WALK_SQL + """,
per AS (SELECT fetch_id, max(pages) FILTER (WHERE page = 1) AS p1,
               max(total) FILTER (WHERE page = 1) AS t1, count(DISTINCT page)::INTEGER AS present
        FROM cls GROUP BY fetch_id),
kr AS (SELECT c.fetch_id, sum(n) AS recs FROM cls c JOIN cut USING (fetch_id)
       WHERE cut.end_reason <> 'malformed' AND c.page BETWEEN 1 AND cut.pages_kept GROUP BY c.fetch_id)
SELECT per.fetch_id, per.p1 AS pages_announced, per.t1 AS total_announced, per.present AS pages_present,
       cut.pages_kept,
       CASE WHEN cut.end_reason = 'malformed' THEN 0 ELSE coalesce(kr.recs, 0) END::BIGINT AS records_kept,
       coalesce(CASE WHEN cut.end_reason = 'malformed' THEN 0 ELSE coalesce(kr.recs, 0) END = per.t1, false) AS complete,
       coalesce(EXISTS (SELECT 1 FROM cls x WHERE x.fetch_id = per.fetch_id AND x.pages <> per.p1), false) AS count_changed
FROM per JOIN cut USING (fetch_id) LEFT JOIN kr USING (fetch_id)
"""

RAW_RECORD_FAULTS_SQL = "WITH RECURSIVE " + _KEPT_RECORDS_SQL + """,
k AS (SELECT *, CASE WHEN json_type(rec) = 'OBJECT' THEN json_keys(rec) ELSE []::VARCHAR[] END AS keys FROM recs)
SELECT fetch_id, page, pos, 'no_value_key' AS fault FROM k WHERE NOT list_contains(keys, 'value')
UNION ALL
SELECT fetch_id, page, pos, 'null_country' FROM k
WHERE NOT list_contains(keys, 'country') OR json_type(rec, '$.country') = 'NULL'
UNION ALL
SELECT fetch_id, page, pos, 'extra_key' FROM k
WHERE len(list_filter(keys, lambda x: x NOT IN ('indicator', 'country', 'countryiso3code', 'date', 'value',
                                           'unit', 'obs_status', 'decimal'))) > 0
"""
