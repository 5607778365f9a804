"""Filtered, limited lookups on the lake tables, one at a time or in bulk.

A lookup names one allowed table, a set of ``column = value`` filters and a
row limit (default 100). Requests are validated before any data is read,
and filters are built as typed ``Column`` expressions from literals - request
text is never pasted into query text.

Rules (first failure wins in bulk replay):

* ``bad_body``: the body is not a JSON object.
* ``bad_table``: ``table_name`` missing, not a string, or not exactly one of
  bodyStyle, color, makeModelYear, country, plate (car is not served).
* ``bad_filters``: ``filters`` present but not an object; a value that is
  null, a list, an object or a boolean; a column not in the table (names
  compared ignoring case); text for a numeric column or a number for a text
  column; for createDateTime, anything but text that parses as an event time.
* ``bad_limit``: ``limit`` present but neither a whole number >= 0 nor a
  string of digits (null fails).

Bulk replay (:func:`serve_requests`) runs entirely in Spark: bodies are
parsed to VARIANT, typed with ``schema_of_variant`` and checked with
higher-order functions row by row, with no shuffle. Match counts take one
scan per table: each row is expanded per filter shape inside the scan's
pipeline and semi-joined with the requested values, so only matching rows
are aggregated.
"""

from __future__ import annotations

import json
import math
import re
import sys
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platelake.functions import parse_event_time, utc_date, utc_text
from platelake.operators.frames import event_time_sql
from platelake.schema import EVENT_DATE, LAKE_COLUMNS, LOOKUP_TABLES
from platelake.session import written

DEFAULT_LIMIT = 100
_DIGITS = re.compile(r"[0-9]+")
_LARGEST_LIMIT = 2**31 - 1
_NUMERIC = ("bigint", "int", "double")
# Accepted event-time text for a createDateTime filter (same rule as parsing).
_TIME_TEXT = re.compile(
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.([0-9]{1,6}))?Z?)?\Z"
)


class LookupError_(ValueError):
    """A rejected lookup request; ``reason`` is one of the rule names."""

    def __init__(self, reason: str, message: str):
        super().__init__(f"{reason}: {message}")
        self.reason = reason


def _parse_time_text(text: str):
    import datetime as dt

    m = _TIME_TEXT.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac = m.groups()
    try:
        return dt.datetime(
            int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0),
            int((frac or "").ljust(6, "0")), tzinfo=dt.timezone.utc,
        )
    except ValueError:
        return None


def validate_request(
    table_name, filters, limit, columns: Mapping[str, list[tuple[str, str]]] | None = None,
    allowed=LOOKUP_TABLES,
) -> tuple[str, list[tuple[str, str, object]], int]:
    """Check one request; return (table, [(column, type, value)], limit) or raise LookupError_."""
    columns = columns or LAKE_COLUMNS
    if not isinstance(table_name, str) or table_name not in allowed:
        raise LookupError_("bad_table", f"table {table_name!r} is not served")
    by_lower = {name.lower(): (name, kind) for name, kind in columns[table_name]}
    if filters is None:
        filters = {}
    if not isinstance(filters, Mapping):
        raise LookupError_("bad_filters", "filters must be an object")
    terms = []
    for key, value in filters.items():
        if value is None or isinstance(value, (bool, list, tuple, dict)):
            raise LookupError_("bad_filters", f"unsupported value for {key!r}")
        if not isinstance(value, (str, int, float)):
            raise LookupError_("bad_filters", f"unsupported value for {key!r}")
        found = by_lower.get(str(key).lower())
        if found is None:
            raise LookupError_("bad_filters", f"unknown column {key!r}")
        name, kind = found
        if kind == "string" and not isinstance(value, str):
            raise LookupError_("bad_filters", f"{name} takes text")
        if kind in _NUMERIC and isinstance(value, str):
            raise LookupError_("bad_filters", f"{name} takes a number")
        if kind == "timestamp":
            if not isinstance(value, str) or _parse_time_text(value) is None:
                raise LookupError_("bad_filters", f"{name} takes event-time text")
        terms.append((name, kind, value))
    if isinstance(limit, bool):
        raise LookupError_("bad_limit", "limit must be a whole number")
    if isinstance(limit, int) and limit >= 0:
        n = limit
    elif isinstance(limit, float) and math.isfinite(limit) and limit.is_integer() and limit >= 0:
        n = int(limit)
    elif isinstance(limit, str) and _DIGITS.fullmatch(limit):
        n = int(limit)
    else:
        raise LookupError_("bad_limit", f"invalid limit {limit!r}")
    return table_name, terms, n


def _term(name: str, kind: str, value) -> Column:
    col = F.col(name)
    if kind == "timestamp":
        return col == parse_event_time(F.lit(value))
    if kind in ("bigint", "int"):
        # Numbers that the column cannot hold match nothing.
        whole = isinstance(value, int) or value.is_integer()
        return col == F.lit(int(value)) if whole and -(2**63) <= value < 2**63 else F.lit(False)
    if kind == "double":
        return col == F.lit(float(value)) if abs(value) <= sys.float_info.max else F.lit(False)
    return col == F.lit(value)


def filter_equals(df: DataFrame, terms: list[tuple[str, str, object]]) -> DataFrame:
    """AND of typed ``column = value`` terms; no terms keeps every row."""
    for name, kind, value in terms:
        df = df.where(_term(name, kind, value))
    return df


def limit_rows(df: DataFrame, n: int = DEFAULT_LIMIT, order_by: list[str] | None = None) -> DataFrame:
    """At most ``n`` rows; ordered first when ``order_by`` is given (a top-k, not a full sort).

    Spark counts limits in 32 bits. Beyond that, rows are numbered by their
    place in their task's output and the outputs before it.
    """
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n) if n <= _LARGEST_LIMIT else _first_rows(df, n)


def _first_rows(df: DataFrame, n: int) -> DataFrame:
    """The first ``n`` rows, however many."""
    rows = written(df.withColumn("_row", F.monotonically_increasing_id()), "lookup")
    # The id holds the task's number above the row's place in its output.
    task = F.shiftright("_row", 33).alias("_task")
    before = F.sum("rows").over(Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1))
    counts = rows.groupBy(task).agg(F.count("*").alias("rows")).select("_task", F.coalesce(before, F.lit(0)).alias("_before"))
    # One row for each task.
    placed = rows.withColumn("_task", task).join(F.broadcast(counts), "_task")
    return placed.where(F.col("_before") + F.col("_row").bitwiseAND((1 << 33) - 1) < F.lit(min(n, 2**63 - 1))).select(*df.columns)


def to_json_records(df: DataFrame) -> DataFrame:
    """One JSON object per row, every column in order, values as text, nulls as JSON null."""
    fields = []
    for f in df.schema.fields:
        c = F.col(f.name)
        c = utc_text(c) if f.dataType.typeName() == "timestamp" else c.cast("string")
        fields.append(c.alias(f.name))
    return df.select(F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("record"))


def lookup(
    tables: Mapping[str, DataFrame], table_name, filters=None, limit=DEFAULT_LIMIT,
    order_by: list[str] | None = None, as_json: bool = True, allowed=LOOKUP_TABLES,
) -> DataFrame:
    """Serve one lookup. Raises :class:`LookupError_` before touching data when rejected."""
    if isinstance(filters, str):
        try:
            filters = json.loads(filters)
        except ValueError as exc:
            raise LookupError_("bad_filters", "filters is not JSON") from exc
    table, terms, n = validate_request(table_name, filters, limit, allowed=allowed)
    df = tables[table]
    out = filter_equals(df, terms)
    if EVENT_DATE in df.columns:
        # A stored table is partitioned by day: the day of a time filter
        # prunes the scan to that one partition.
        for name, kind, value in terms:
            if kind == "timestamp":
                out = out.where(F.col(EVENT_DATE) == utc_date(parse_event_time(F.lit(value))))
        out = out.select(*[c for c, _ in LAKE_COLUMNS[table]])
    out = limit_rows(out, n, order_by)
    return to_json_records(out) if as_json else out


# -- bulk replay ---------------------------------------------------------------

def _schema_map(columns: Mapping[str, list[tuple[str, str]]]) -> Column:
    """Literal map table -> (lower-case column -> type)."""
    per_table = []
    for table in LOOKUP_TABLES:
        inner = F.create_map(*[x for name, kind in columns[table] for x in (F.lit(name.lower()), F.lit(kind))])
        per_table += [F.lit(table), inner]
    return F.create_map(*per_table)


def _is_numeric_type(t: Column) -> Column:
    return t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")


def request_body(body: Column) -> Column:
    """The one JSON value of a request's body as a variant; null if it is not exactly one."""
    # As the only element of a list, a body cannot hide a second value or other text behind the first.
    listed = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    return F.when(F.size(F.try_variant_get(listed, "$", "array<variant>")) == 1, F.try_variant_get(listed, "$[0]", "variant"))


def classify_requests(requests: DataFrame, columns: Mapping[str, list[tuple[str, str]]] | None = None) -> DataFrame:
    """Per request: table, filters (map of column -> variant), limit, reason (null when accepted).

    ``requests`` needs ``request_id`` and ``body``; logged repeats (same
    request_id) are dropped first. Row-local: no shuffle beyond that dedup.
    """
    columns = columns or LAKE_COLUMNS
    reqs = requests.dropDuplicates(["request_id"])
    v = request_body(F.col("body"))
    body_type = F.schema_of_variant(v)
    tv = F.try_variant_get(v, "$.table_name", "variant")
    table = F.try_variant_get(tv, "$", "string")
    fv = F.try_variant_get(v, "$.filters", "variant")
    fmap = F.try_variant_get(fv, "$", "map<string,variant>")
    lv = F.try_variant_get(v, "$.limit", "variant")
    schema = _schema_map(columns)

    def filter_ok(e: Column) -> Column:
        t = F.schema_of_variant(e["value"])
        kind = F.element_at(F.element_at(schema, table), F.lower(e["key"]))
        text = F.try_variant_get(e["value"], "$", "string")
        return (
            kind.isNotNull()
            & ~t.isin("VOID", "BOOLEAN") & ~t.startswith("ARRAY") & ~t.startswith("OBJECT")
            & F.when(kind == "string", t == "STRING")
            .when(kind == "timestamp", (t == "STRING") & parse_event_time(text).isNotNull())
            .otherwise(_is_numeric_type(t))
        )

    l_type = F.schema_of_variant(lv)
    l_num = F.try_variant_get(lv, "$", "double")
    l_text = F.try_variant_get(lv, "$", "string")
    limit_ok = (
        (_is_numeric_type(l_type) & (l_num >= 0) & (l_num % 1 == 0))
        | ((l_type == "STRING") & l_text.rlike(r"^[0-9]+\z"))
    )
    limit_value = F.when(lv.isNull(), F.lit(DEFAULT_LIMIT).cast("decimal(38,0)")).otherwise(
        F.coalesce(
            F.try_variant_get(lv, "$", "decimal(38,0)"), l_text.try_cast("decimal(38,0)"),
            F.when(limit_ok, F.lit("9" * 38).cast("decimal(38,0)")),  # larger than any table
        )
    )
    reason = (
        F.when(v.isNull() | ~body_type.startswith("OBJECT"), F.lit("bad_body"))
        .when(tv.isNull() | (F.schema_of_variant(tv) != "STRING") | ~table.isin(*LOOKUP_TABLES), F.lit("bad_table"))
        .when(fv.isNotNull() & (fmap.isNull() | ~F.schema_of_variant(fv).startswith("OBJECT")), F.lit("bad_filters"))
        .when(fmap.isNotNull() & ~F.forall(F.map_entries(fmap), filter_ok), F.lit("bad_filters"))
        .when(lv.isNotNull() & ~limit_ok, F.lit("bad_limit"))
    )
    return reqs.select(
        "*",
        table.alias("table_name"),
        F.coalesce(fmap, F.create_map().cast("map<string,variant>")).alias("filters"),
        limit_value.alias("limit"),
        reason.alias("reason"),
    )


def _typed_filter(fmap: Column, name: str, kind: str) -> tuple[Column, Column]:
    """(value typed as the column, impossible flag) for one column of a filter map."""
    entries = F.filter(F.map_entries(fmap), lambda e: F.lower(e["key"]) == name.lower())
    if kind == "timestamp":
        values = F.transform(entries, lambda e: parse_event_time(F.try_variant_get(e["value"], "$", "string")))
    elif kind in ("bigint", "int"):
        values = F.transform(entries, lambda e: F.try_variant_get(e["value"], "$", "decimal(38,6)"))
    elif kind == "double":
        values = F.transform(entries, lambda e: F.try_variant_get(e["value"], "$", "double"))
    else:
        values = F.transform(entries, lambda e: F.try_variant_get(e["value"], "$", "string"))
    distinct = F.array_distinct(values)
    value = F.get(distinct, 0)
    impossible = F.size(distinct) > 1
    if kind in ("bigint", "int"):
        impossible = impossible | (value != F.floor(value))
        value = value.cast("bigint")
    return value, impossible


def _key_is(name: str):
    return lambda k: F.lower(k) == name.lower()


def match_counts(accepted: DataFrame, tables: Mapping[str, DataFrame],
                 columns: Mapping[str, list[tuple[str, str]]] | None = None) -> DataFrame:
    """(request_id, matches) for accepted requests against the lake tables.

    Per table, each row is expanded once per distinct filter shape (the set
    of columns a request filters on) inside the scan's pipeline, then
    semi-joined with the distinct requested value tuples. Only matching rows
    reach the aggregate, so the shuffle is proportional to the matches, not
    to the table times the shapes. The shapes and request counts are
    collected in one small job (a few column-name sets). How the requested
    values are joined is left to Spark, which knows their measured size.
    """
    columns = columns or LAKE_COLUMNS
    shape_rows = accepted.groupBy(
        "table_name",
        F.array_sort(F.array_distinct(F.transform(F.map_keys("filters"), F.lower))).alias("keys"),
    ).count().collect()
    shapes_by_table: dict[str, set[int]] = {}
    for row in shape_rows:
        names = [c.lower() for c, _ in columns[row["table_name"]]]
        keys = set(row["keys"])
        gid = sum(1 << i for i, c in enumerate(names) if c in keys)
        shapes_by_table.setdefault(row["table_name"], set()).add(gid)
    parts = []
    for table, shapes in shapes_by_table.items():
        cols = columns[table]
        n = len(cols)
        reqs = accepted.where(F.col("table_name") == table)
        typed, flags, present = [], [], []
        for i, (name, kind) in enumerate(cols):
            value, impossible = _typed_filter(F.col("filters"), name, kind)
            typed.append(value.alias(f"v{i}"))
            flags.append(impossible)
            present.append(F.exists(F.map_keys("filters"), _key_is(name)))
        gid = sum((F.when(p, 1 << i).otherwise(0) for i, p in enumerate(present)), F.lit(0))
        impossible_any = F.lit(False)
        for f in flags:
            impossible_any = impossible_any | F.coalesce(f, F.lit(False))
        shaped = reqs.select("request_id", gid.cast("bigint").alias("gid"), impossible_any.alias("impossible"), *typed)
        keys = ["gid"] + [f"v{i}" for i in range(n)]
        wanted = shaped.where(~F.col("impossible")).select(*keys).distinct()
        source = tables[table].select(*[F.col(c).alias(f"v{i}") for i, (c, _) in enumerate(cols)])
        types = {f"v{i}": source.schema[f"v{i}"].dataType for i in range(n)}
        variants = [
            F.struct(F.lit(g).cast("bigint").alias("gid"), *[
                (F.col(f"v{i}") if (g >> i) & 1 else F.lit(None).cast(types[f"v{i}"])).alias(f"v{i}")
                for i in range(n)
            ])
            for g in sorted(shapes)
        ]
        expanded = source.select(F.explode(F.array(*variants)).alias("e")).select("e.*")
        matched = expanded.join(wanted, [expanded[k].eqNullSafe(wanted[k]) for k in keys], "left_semi")
        counted = matched.groupBy(*keys).agg(F.count(F.lit(1)).alias("matches"))
        cond = [F.col(f"q.{k}").eqNullSafe(F.col(f"c.{k}")) for k in keys]
        joined = shaped.alias("q").join(counted.alias("c"), cond, "left").select(
            F.col("q.request_id").alias("request_id"),
            F.when(F.col("q.impossible"), F.lit(0)).otherwise(F.coalesce(F.col("c.matches"), F.lit(0)))
            .cast("bigint").alias("matches"),
        )
        parts.append(joined)
    if not parts:
        return accepted.sparkSession.createDataFrame([], "request_id bigint, matches bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def serve_requests(requests: DataFrame, tables: Mapping[str, DataFrame],
                   columns: Mapping[str, list[tuple[str, str]]] | None = None) -> DataFrame:
    """Replay a request log: (request_id, status, reason, rows_returned) per distinct request."""
    return answer_requests(classify_requests(requests, columns), tables, columns)


def answer_requests(classified: DataFrame, tables: Mapping[str, DataFrame],
                    columns: Mapping[str, list[tuple[str, str]]] | None = None) -> DataFrame:
    """Answer classified requests; each table reads them again, so a stored copy saves most of the work."""
    accepted = classified.where(F.col("reason").isNull())
    counts = match_counts(accepted, tables, columns)
    rows = F.least(F.col("limit"), F.col("matches").cast("decimal(38,0)")).cast("bigint")
    return classified.join(counts, "request_id", "left").select(
        "request_id",
        F.when(F.col("reason").isNull(), F.lit("ok")).otherwise(F.lit("rejected")).alias("status"),
        "reason",
        F.when(F.col("reason").isNull(), rows).alias("rows_returned"),
    )


def usage_daily(requests: DataFrame, columns: Mapping[str, list[tuple[str, str]]] | None = None) -> DataFrame:
    """Requests and rejected requests per client and UTC day of receipt."""
    from platelake.functions import utc_date

    classified = classify_requests(requests, columns)
    return classified.groupBy("client_id", utc_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count("reason").alias("rejected"),
    )


def lake_columns_map(lake_columns: DataFrame) -> dict[str, list[tuple[str, str]]]:
    """The expected lake schema table as {table: [(column, type)]} in position order.

    The schema table is fixed-size metadata (a few dozen rows).
    """
    rows = lake_columns.select("table_name", "position", "column_name", "data_type").distinct().collect()
    out: dict[str, list[tuple[int, str, str]]] = {}
    for r in rows:
        out.setdefault(r["table_name"], []).append((r["position"], r["column_name"], r["data_type"]))
    return {t: [(c, k) for _, c, k in sorted(v)] for t, v in out.items()}


# -- reference SQL (DuckDB) ------------------------------------------------------
# The request rules restated with DuckDB's JSON functions, against the
# lake_columns table for column names and types.

_CLASSIFIED_REQUESTS_SQL = f"""requests AS (
  SELECT DISTINCT request_id, client_id, received_at, body FROM lookup_requests
),
parsed AS (
  SELECT *, json_valid(body) AS is_json FROM requests
),
typed AS (
  SELECT *,
         CASE WHEN is_json THEN json_type(body) END AS body_type,
         CASE WHEN is_json THEN json_type(body, '$.table_name') END AS table_type,
         CASE WHEN is_json THEN body ->> '$.table_name' END AS table_text,
         CASE WHEN is_json THEN json_type(body, '$.filters') END AS filters_type,
         CASE WHEN is_json THEN json_type(body, '$.limit') END AS limit_type,
         CASE WHEN is_json THEN body ->> '$.limit' END AS limit_text
  FROM parsed
),
entries AS (
  SELECT t.request_id, e.key AS k, e.value AS v, json_type(e.value) AS vtype
  FROM typed t,
       unnest(map_entries(json_transform(json_extract(t.body, '$.filters'), '"MAP(VARCHAR, JSON)"'))) AS u(e)
  WHERE t.body_type = 'OBJECT' AND t.filters_type = 'OBJECT'
),
bad_entries AS (
  SELECT DISTINCT en.request_id
  FROM entries en JOIN typed t USING (request_id)
  LEFT JOIN lake_columns lc ON lc.table_name = t.table_text AND lower(lc.column_name) = lower(en.k)
  WHERE en.v IS NULL OR en.vtype IN ('NULL', 'BOOLEAN', 'ARRAY', 'OBJECT')
     OR lc.column_name IS NULL
     OR (lc.data_type = 'string' AND en.vtype <> 'VARCHAR')
     OR (lc.data_type IN ('bigint', 'int', 'double') AND en.vtype NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE'))
     OR (lc.data_type = 'timestamp' AND (en.vtype <> 'VARCHAR'
         OR ({event_time_sql("(en.v ->> '$')")}) IS NULL))
),
classified AS (
  SELECT t.*,
    CASE
      WHEN NOT t.is_json OR t.body_type <> 'OBJECT' THEN 'bad_body'
      WHEN t.table_type IS DISTINCT FROM 'VARCHAR'
           OR t.table_text NOT IN ('bodyStyle', 'color', 'makeModelYear', 'country', 'plate') THEN 'bad_table'
      WHEN t.filters_type IS NOT NULL AND t.filters_type <> 'OBJECT' THEN 'bad_filters'
      WHEN t.request_id IN (SELECT request_id FROM bad_entries) THEN 'bad_filters'
      WHEN t.limit_type IS NOT NULL AND NOT (
             (t.limit_type IN ('BIGINT', 'UBIGINT') AND TRY_CAST(t.limit_text AS HUGEINT) >= 0)
          OR (t.limit_type = 'DOUBLE' AND TRY_CAST(t.limit_text AS DOUBLE) >= 0
              AND TRY_CAST(t.limit_text AS DOUBLE) = floor(TRY_CAST(t.limit_text AS DOUBLE)))
          OR (t.limit_type = 'VARCHAR' AND regexp_full_match(t.limit_text, '[0-9]+'))) THEN 'bad_limit'
    END AS reason
  FROM typed t
)"""

LOOKUP_USAGE_DAILY_SQL = f"""WITH {_CLASSIFIED_REQUESTS_SQL}
SELECT client_id, CAST(timezone('UTC', received_at) AS DATE) AS day,
       count(*) AS requests, count(reason) AS rejected
FROM classified GROUP BY 1, 2"""
