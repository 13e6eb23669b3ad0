"""The counting service's request log, answered as batch jobs.

Each logged request names the columns to count by (``cat``, export header
names) and whether to save (``save``). Requests are validated with column
expressions; the distinct breakdowns they ask for (a small set, bounded by
the request vocabulary, never by the data) fix the shape of one counting
scan over the crime records that answers all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freqtab.names import CRIME_HEADER_NAMES, MAX_STORAGE_NAME_BYTES
from freqtab.operators.counts import count_many, number_rows
from freqtab.plans.crime import crime_records, with_header_names
from freqtab.names import check_columns
from freqtab.sinks.storage import ParquetSink, Sink, save_breakdown_counts
from freqtab.sources.tables import load_table
from freqtab.workspace import materialize, scratch_path

REQUESTS_TABLE = "breakdown_requests"


def _known(x: Column) -> Column:
    return F.array_contains(F.array(*[F.lit(n) for n in CRIME_HEADER_NAMES]), x)


def validate_requests(requests: DataFrame) -> DataFrame:
    """Per request: canonical ``columns`` (sorted by code point, repeats kept),
    ``status`` (``no_columns``, ``unknown_column``, ``bad_name`` or ``ok``),
    the storage ``table_name`` and whether ``save`` is exactly ``true``."""
    cat = F.col("cat")
    columns = F.when(cat.isNotNull(), F.array_sort(cat))
    name = F.lower(F.array_join(F.transform(columns, lambda x: F.replace(x, F.lit(" "), F.lit("_"))), "_"))
    bad_name = ~name.rlike("^[a-z_][a-z0-9_]*$") | (F.octet_length(name) > MAX_STORAGE_NAME_BYTES)
    status = (F.when(cat.isNull() | (F.size(cat) == 0), "no_columns")
              .when(F.exists(cat, lambda x: x.isNull() | ~_known(x)), "unknown_column")
              .when(bad_name, "bad_name")
              .otherwise("ok"))
    first_unknown = F.get(F.filter(cat, lambda x: x.isNull() | ~_known(x)), 0)
    return requests.select(
        "request_id", "received_at", "cat", columns.alias("columns"), status.alias("status"),
        F.when(status.isin("ok", "bad_name"), name).alias("table_name"),
        F.col("save").eqNullSafe("true").alias("save"),
        first_unknown.alias("unknown_name"),
    )


def validate_breakdown_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each logged request checked, with its canonical breakdown and table name."""
    v = validate_requests(load_table(spark, base_dir, REQUESTS_TABLE))
    return v.select("request_id", "columns", "status", "table_name", "save")


def _requested_breakdowns(valid: DataFrame) -> list[tuple[str, ...]]:
    # the distinct breakdowns asked for: request metadata that shapes the plan
    return sorted(tuple(r.columns) for r in valid.select("columns").distinct().collect())


def _stored(df: DataFrame, name: str) -> DataFrame:
    """The rows written as a table and read back, so that joins with it are planned from its real size: a log that
    fits the broadcast limit goes to the groups, and a breakdown's groups never meet in one task."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _numbered_groups(many: DataFrame, width: int) -> DataFrame:
    """Report lines of every breakdown of a :func:`count_many` result:
    ``(columns, rank, line)``. Ranks come from one distributed
    numbering, offset per breakdown, so no breakdown's groups meet in one task."""
    lines = many.select("columns", F.array_join("columns", "\u0000").alias("_b"), "key", "n",
                        report_line_from_key(F.col("key"), F.col("n")).alias("line"))
    # within one breakdown all keys have one length, so comparing elements in
    # turn (NULL first) is the key order; flat strings sort faster than arrays
    elements = [F.get(F.col("key"), i).asc_nulls_first() for i in range(width)]
    numbered = number_rows(lines, [F.col("_b"), F.col("n").desc(), *elements], "_i")
    firsts = numbered.groupBy("columns").agg(F.min("_i").alias("_first"))
    # firsts holds one row per requested breakdown
    joined = numbered.join(F.broadcast(firsts), "columns")
    return joined.select("columns", (F.col("_i") - F.col("_first") + 1).alias("rank"), "line")


def report_line_from_key(key: Column, n: Column) -> Column:
    """``value: n`` for a one-element key, ``[a, b]: n`` for longer ones; NULL as ``null``."""
    text = F.transform(key, lambda x: F.coalesce(x, F.lit("null")))
    several = F.concat(F.lit("["), F.array_join(text, ", "), F.lit("]: "), n.cast("string"))
    single = F.concat(F.get(text, 0), F.lit(": "), n.cast("string"))
    return F.when(F.size(key) == 1, single).otherwise(several)


def serve_breakdown_requests(spark: SparkSession, base_dir: str, sink: Sink | None = None) -> DataFrame:
    """Answer every logged request as the counting service would.

    Lines per request: for an unknown column one error line; otherwise an
    empty line, the title and one line per group in report order. A request
    whose save is exactly ``true`` ends with ``G records saved to db!`` (G the
    groups written, 0 when none) and its breakdown is saved.
    """
    sink = sink or ParquetSink(scratch_path(spark, "storage"))
    v = _stored(validate_requests(load_table(spark, base_dir, REQUESTS_TABLE)), "requests")
    printable = v.where(F.col("status").isin("ok", "bad_name"))
    breakdowns = _requested_breakdowns(printable)
    records = with_header_names(crime_records(spark, base_dir))
    schema = "request_id bigint, line_no bigint, line string"
    many = None
    if breakdowns:
        check_columns(records.columns, [c for b in breakdowns for c in b])
        many = materialize(count_many(records, breakdowns))
        groups = _numbered_groups(many, max(len(b) for b in breakdowns))
        sizes = _stored(many.groupBy("columns").agg(F.count("*").alias("n_groups")), "breakdown-sizes")
    else:
        groups = spark.createDataFrame([], "columns array<string>, rank bigint, line string")
        sizes = spark.createDataFrame([], "columns array<string>, n_groups bigint")
    with_size = printable.join(sizes, "columns", "left")
    head = with_size.select("request_id", F.inline(F.array(
        F.struct(F.lit(1).cast("bigint").alias("line_no"), F.lit("").alias("line")),
        F.struct(F.lit(2).cast("bigint").alias("line_no"),
                 F.concat(F.array_join("columns", " x "), F.lit("!")).alias("line")))))
    body = printable.select("request_id", "columns").join(groups, "columns").select(
        "request_id", (F.col("rank") + 2).alias("line_no"), "line")
    errors = v.where(F.col("status") == "unknown_column").select(
        "request_id", F.lit(1).cast("bigint").alias("line_no"),
        F.concat(F.lit("error: unknown column "), F.col("unknown_name")).alias("line"))
    written = F.when(F.col("status") == "ok", F.coalesce(F.col("n_groups"), F.lit(0))).otherwise(F.lit(0))
    lines_before = (F.when(F.col("status").isin("ok", "bad_name"), F.coalesce(F.col("n_groups"), F.lit(0)) + 2)
                    .when(F.col("status") == "unknown_column", 1).otherwise(0))
    saves = v.join(sizes, "columns", "left").where(F.col("save")).select(
        "request_id", (lines_before + 1).cast("bigint").alias("line_no"),
        F.concat(written.cast("string"), F.lit(" records saved to db!")).alias("line"))
    to_save = [b for b in _requested_breakdowns(v.where((F.col("status") == "ok") & F.col("save")))]
    if to_save:
        save_breakdown_counts(many, to_save, sink)
    return head.unionByName(body).unionByName(errors).unionByName(saves).select(
        *[F.col(c) for c in ("request_id", "line_no", "line")]).to(spark.createDataFrame([], schema).schema)


def replay_requests_with_session_state(spark: SparkSession, base_dir: str, sink: Sink | None = None) -> DataFrame:
    """Replay the log with the original save scope: a save writes every
    breakdown requested so far (one or two known names; a repeat replaces
    itself). One row per saving request: tables in the session and the sum
    of their group counts.

    Each breakdown enters the session at its first request. The saving
    requests are matched to the breakdowns that entered at or before them;
    the breakdown side is one row per distinct one- or two-name breakdown of
    22 columns (at most 275 rows), so it is broadcast.
    """
    sink = sink or ParquetSink(scratch_path(spark, "storage"))
    v = materialize(validate_requests(load_table(spark, base_dir, REQUESTS_TABLE)))
    eligible = v.where((F.col("status") == "ok") & (F.size("cat") <= 2))
    entered = eligible.groupBy("columns").agg(F.min("received_at").alias("entered_at"))
    breakdowns = _requested_breakdowns(eligible)
    records = with_header_names(crime_records(spark, base_dir))
    saving = v.where(F.col("save")).select("request_id", "received_at")
    if not breakdowns:
        return saving.select("request_id", F.lit(0).cast("bigint").alias("n_tables"),
                             F.lit(0).cast("bigint").alias("saved_total"))
    many = materialize(count_many(records, breakdowns))
    sizes = many.groupBy("columns").agg(F.count(F.lit(1)).alias("n_groups"))
    session = materialize(entered.join(sizes, "columns"))
    matched = saving.join(F.broadcast(session), session["entered_at"] <= saving["received_at"], "left")
    out = matched.groupBy("request_id").agg(F.count("columns").alias("n_tables"),
                                            F.coalesce(F.sum("n_groups"), F.lit(0)).cast("bigint").alias("saved_total"))
    last_save = v.where(F.col("save")).agg(F.max("received_at")).first()[0]
    final_session = [tuple(r.columns) for r in session.where(F.col("entered_at") <= F.lit(last_save)).collect()]
    if final_session:
        save_breakdown_counts(many, final_session, sink)
    return out


# DuckDB statement stating what validate_breakdown_requests returns.
_KNOWN_SQL = "[" + ", ".join(f"'{n}'" for n in CRIME_HEADER_NAMES) + "]"

VALIDATED_REQUESTS_SQL = f"""
WITH r AS (
  SELECT request_id, cat, save, list_sort(cat, 'ASC', 'NULLS LAST') AS cols FROM {REQUESTS_TABLE}
), n AS (
  SELECT *, lower(array_to_string(list_transform(cols, lambda x: replace(x, ' ', '_')), '_')) AS tn,
         len(list_filter(cat, lambda x: x IS NULL OR NOT list_contains({_KNOWN_SQL}, x))) AS n_unknown
  FROM r
), s AS (
  SELECT *, CASE WHEN cat IS NULL OR len(cat) = 0 THEN 'no_columns'
                 WHEN n_unknown > 0 THEN 'unknown_column'
                 WHEN NOT regexp_full_match(tn, '[a-z_][a-z0-9_]*') OR strlen(tn) > {MAX_STORAGE_NAME_BYTES}
                   THEN 'bad_name'
                 ELSE 'ok' END AS status
  FROM n
)
SELECT request_id, CASE WHEN cat IS NOT NULL THEN cols END AS columns, status,
       CASE WHEN status IN ('ok', 'bad_name') THEN tn END AS table_name,
       coalesce(save = 'true', false) AS save
FROM s
"""
