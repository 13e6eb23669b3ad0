"""Frequency-table jobs: breakdowns of the crime records and of other tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freqtab.functions.text import ascii_trim, parse_12h_timestamp
from freqtab.operators.cleaning import latest_versions
from freqtab.operators.counts import (
    column_position,
    count_by,
    count_every_column,
    count_pairs,
    count_many,
    describe_table,
    order_by_count,
    pair_association,
    top_k,
    top_k_per_group,
)
from freqtab.operators.history import counts_as_of_month_end
from freqtab.names import CRIME_TABLE_COLUMNS
from freqtab.plans.crime import crime_records, with_header_names
from freqtab.sources.tables import load_table

# Columns holding categories rather than identifiers, coordinates or times.
CATEGORICAL_COLUMNS = ("primary_type", "location_description", "arrest", "domestic",
                       "district", "ward", "community_area", "fbi_code")


def count_by_primary_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per exact Primary Type value, most frequent first."""
    return order_by_count(count_by(crime_records(spark, base_dir), "primary_type"))


def count_by_location_and_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per occurring (Location Description, Primary Type) pair, most frequent first."""
    return order_by_count(count_by(crime_records(spark, base_dir), "primary_type", "location_description"))


def count_by_arrest_and_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per (Arrest, Primary Type) pair; ``true``, ``TRUE`` and NULL stay apart."""
    return order_by_count(count_by(crime_records(spark, base_dir), "primary_type", "arrest"))


def count_by_district_type_arrest(spark: SparkSession, base_dir: str) -> DataFrame:
    """A three-column breakdown: Arrest, District, Primary Type."""
    return order_by_count(count_by(crime_records(spark, base_dir), "district", "primary_type", "arrest"))


def count_by_block_and_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per (Block, Primary Type): high cardinality with one very large block.

    The partial aggregate folds the large block's rows inside each task, so
    the shuffle carries at most one row per pair and task.
    """
    return order_by_count(count_by(crime_records(spark, base_dir), "block", "primary_type"))


def normalized_count_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per Primary Type after trimming and upper-casing, so case variants merge."""
    df = crime_records(spark, base_dir)
    normal = df.select(F.upper(ascii_trim("primary_type")).alias("primary_type"))
    return order_by_count(count_by(normal, "primary_type"))


def count_by_month_and_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per calendar month of occurrence (``YYYY-MM``) and Primary Type.

    A Date that is not a 12-hour timestamp (stray header rows) gives month NULL.
    """
    df = crime_records(spark, base_dir)
    month = F.date_format(parse_12h_timestamp("incident_date"), "yyyy-MM")
    counts = count_by(df.select(month.alias("month"), "primary_type"), "month", "primary_type")
    return counts.orderBy(F.col("month").asc_nulls_first(), F.col("n").desc(), F.col("primary_type").asc_nulls_first())


def top_location_type_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty most frequent (Location Description, Primary Type) pairs, ranked."""
    return top_k(count_by(crime_records(spark, base_dir), "location_description", "primary_type"), 20)


def top_types_per_district(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three most frequent Primary Type values of each District."""
    counts = count_by(crime_records(spark, base_dir), "district", "primary_type")
    return top_k_per_group(counts, ["district"], 3)


def count_by_type_latest_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current incidents per Primary Type, each incident once at its latest version."""
    current = latest_versions(crime_records(spark, base_dir), "id", "updated_on", skip_key="ID", versions_col=None)
    return order_by_count(count_by(current, "primary_type"))


def count_by_ward_and_type_latest_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current incidents per (Primary Type, Ward), each incident once at its latest version."""
    current = latest_versions(crime_records(spark, base_dir), "id", "updated_on", skip_key="ID", versions_col=None)
    return order_by_count(count_by(current, "primary_type", "ward"))


def count_current_by_location_and_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current incidents per (Location Description, Primary Type), each incident
    once at its latest version: the service's documented breakdown without
    re-issued versions and repeated rows inflating the counts."""
    current = latest_versions(crime_records(spark, base_dir), "id", "updated_on", skip_key="ID", versions_col=None)
    return order_by_count(count_by(current, "location_description", "primary_type"))


def count_every_crime_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-way frequency table of all 22 columns in one long table, table order."""
    df = crime_records(spark, base_dir)
    freq = count_every_column(df, CRIME_TABLE_COLUMNS)
    return freq.orderBy(column_position(CRIME_TABLE_COLUMNS), F.col("n").desc(), F.col("value").asc_nulls_first())


def count_many_breakdowns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Several breakdowns requested by export header name, each computed once, one scan."""
    df = with_header_names(crime_records(spark, base_dir))
    requested = [["Primary Type"], ["Location Description"], ["Primary Type", "Location Description"],
                 ["Location Description", "Primary Type"], ["Arrest", "Primary Type"]]
    return count_many(df, requested)


def count_categorical_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two-way tables for all 28 pairs of the eight categorical columns, one scan.

    Each row expands into 28 (pair, values) rows that one aggregation counts;
    the partial aggregate keeps the shuffle to one row per group and task.
    """
    return count_pairs(crime_records(spark, base_dir), CATEGORICAL_COLUMNS)


def category_pair_association(spark: SparkSession, base_dir: str) -> DataFrame:
    """How strongly each pair of categorical columns goes together among the current incidents."""
    current = latest_versions(crime_records(spark, base_dir), "id", "updated_on", skip_key="ID", versions_col=None)
    return pair_association(count_pairs(current, CATEGORICAL_COLUMNS))


def arrests_as_of_month_end(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the Arrest by Primary Type table said at every past month end, given later re-issues."""
    return counts_as_of_month_end(crime_records(spark, base_dir), "id", "updated_on", ["arrest", "primary_type"], skip_key="ID")


def describe_crime_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dimensions and header of the crime table, as the describe answer gives them."""
    return describe_table(crime_records(spark, base_dir))


# Breakdowns of the shared star-schema tables.

def orders_priority_status_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders per (priority, status), most frequent first: the flagship breakdown."""
    orders = load_table(spark, base_dir, "orders")
    return order_by_count(count_by(orders, "o_orderstatus", "o_orderpriority"))


def lineitem_status_flag_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line items per (line status, return flag)."""
    return order_by_count(count_by(load_table(spark, base_dir, "lineitem"), "l_returnflag", "l_linestatus"))


def lineitem_part_supplier_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line items per (part, supplier): high cardinality, integer keys kept."""
    return order_by_count(count_by(load_table(spark, base_dir, "lineitem"), "l_partkey", "l_suppkey"))


def events_type_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events per event type, most frequent first."""
    return order_by_count(count_by(load_table(spark, base_dir, "events"), "event_type"))


def part_brand_type_top20(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty most frequent (brand, type) pairs of parts, ranked."""
    return top_k(count_by(load_table(spark, base_dir, "part"), "p_brand", "p_type"), 20)


def orders_count_many(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three order breakdowns (four requested, two equal once sorted) from one scan."""
    orders = load_table(spark, base_dir, "orders")
    return count_many(orders, [["o_orderstatus"], ["o_orderpriority"], ["o_orderstatus", "o_orderpriority"],
                               ["o_orderpriority", "o_orderstatus"]])


def describe_lineitem(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dimensions and header of the line item table."""
    return describe_table(load_table(spark, base_dir, "lineitem"))


# DuckDB statements over the same tables (registered as views under their
# names) that state what the jobs above return; tests compare the two.

_ORDER_NULLS = " ASC NULLS FIRST"
_TIME_12H = "'%m/%d/%Y %I:%M:%S %p'"


def _grouped_sql(table: str, keys: list[str]) -> str:
    k = ", ".join(keys)
    order = ", ".join(f"{c}{_ORDER_NULLS}" for c in keys)
    return f"SELECT {k}, count(*) AS n FROM {table} GROUP BY {k} ORDER BY n DESC, {order}"


PRIMARY_TYPE_COUNTS_SQL = _grouped_sql("crime_records", ["primary_type"])
LOCATION_TYPE_COUNTS_SQL = _grouped_sql("crime_records", ["location_description", "primary_type"])
ARREST_TYPE_COUNTS_SQL = _grouped_sql("crime_records", ["arrest", "primary_type"])
DISTRICT_TYPE_ARREST_COUNTS_SQL = _grouped_sql("crime_records", ["arrest", "district", "primary_type"])
BLOCK_TYPE_COUNTS_SQL = _grouped_sql("crime_records", ["block", "primary_type"])
ORDERS_PRIORITY_STATUS_COUNTS_SQL = _grouped_sql("orders", ["o_orderpriority", "o_orderstatus"])
LINEITEM_STATUS_FLAG_COUNTS_SQL = _grouped_sql("lineitem", ["l_linestatus", "l_returnflag"])
LINEITEM_PART_SUPPLIER_COUNTS_SQL = _grouped_sql("lineitem", ["l_partkey", "l_suppkey"])
EVENT_TYPE_COUNTS_SQL = _grouped_sql("events", ["event_type"])

NORMALIZED_TYPE_COUNTS_SQL = """
SELECT upper(regexp_replace(primary_type, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) AS primary_type,
       count(*) AS n
FROM crime_records GROUP BY 1 ORDER BY n DESC, primary_type ASC NULLS FIRST
"""

MONTH_TYPE_COUNTS_SQL = f"""
SELECT strftime(try_strptime(incident_date, {_TIME_12H}), '%Y-%m') AS month, primary_type, count(*) AS n
FROM crime_records GROUP BY 1, 2
ORDER BY month ASC NULLS FIRST, n DESC, primary_type ASC NULLS FIRST
"""

TOP_LOCATION_TYPE_PAIRS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, location_description ASC NULLS FIRST,
                               primary_type ASC NULLS FIRST) AS INTEGER) AS rank,
       location_description, primary_type, n
FROM (SELECT location_description, primary_type, count(*) AS n FROM crime_records GROUP BY 1, 2)
ORDER BY rank LIMIT 20
"""

TOP_TYPES_PER_DISTRICT_SQL = """
SELECT district, CAST(row_number() OVER (PARTITION BY district ORDER BY n DESC, primary_type ASC NULLS FIRST)
                      AS INTEGER) AS rank, primary_type, n
FROM (SELECT district, primary_type, count(*) AS n FROM crime_records GROUP BY 1, 2)
QUALIFY rank <= 3
"""

LATEST_VERSION_TYPE_COUNTS_SQL = f"""
WITH candidates AS (
  SELECT *, try_strptime(updated_on, {_TIME_12H}) AS ts FROM crime_records WHERE id <> 'ID'
), latest AS (
  SELECT * FROM candidates WHERE ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts DESC, updated_on DESC) = 1
)
SELECT primary_type, count(*) AS n FROM latest GROUP BY 1 ORDER BY n DESC, primary_type ASC NULLS FIRST
"""

LATEST_VERSION_WARD_TYPE_COUNTS_SQL = LATEST_VERSION_TYPE_COUNTS_SQL.replace(
    "SELECT primary_type, count(*) AS n FROM latest GROUP BY 1 ORDER BY n DESC, primary_type ASC NULLS FIRST",
    "SELECT primary_type, ward, count(*) AS n FROM latest GROUP BY 1, 2 ORDER BY n DESC, 1 NULLS FIRST, 2 NULLS FIRST")

CURRENT_LOCATION_TYPE_COUNTS_SQL = f"""
WITH candidates AS (
  SELECT *, try_strptime(updated_on, {_TIME_12H}) AS ts FROM crime_records WHERE id <> 'ID'
), latest AS (
  SELECT * FROM candidates WHERE ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts DESC, updated_on DESC) = 1
)
SELECT location_description, primary_type, count(*) AS n FROM latest GROUP BY 1, 2
ORDER BY n DESC, location_description ASC NULLS FIRST, primary_type ASC NULLS FIRST
"""

EVERY_COLUMN_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS n FROM crime_records GROUP BY {c}"
    for c in CRIME_TABLE_COLUMNS)

CRIME_BREAKDOWN_COUNTS_SQL = """
SELECT ['Primary Type'] AS columns, [primary_type] AS key, count(*) AS n FROM crime_records GROUP BY primary_type
UNION ALL
SELECT ['Location Description'], [location_description], count(*) FROM crime_records GROUP BY location_description
UNION ALL
SELECT ['Location Description', 'Primary Type'], [location_description, primary_type], count(*)
FROM crime_records GROUP BY location_description, primary_type
UNION ALL
SELECT ['Arrest', 'Primary Type'], [arrest, primary_type], count(*) FROM crime_records GROUP BY arrest, primary_type
"""

_UPDATED = "try_strptime(updated_on, '%m/%d/%Y %I:%M:%S %p')"
_CURRENT = f"""
  SELECT * FROM crime_records WHERE id <> 'ID' AND {_UPDATED} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY {_UPDATED} DESC) = 1
"""

CATEGORY_PAIR_ASSOCIATION_SQL = f"WITH latest AS ({_CURRENT}), pairs AS (" + "\nUNION ALL\n".join(f"""
  SELECT '{a}' AS column_a, '{b}' AS column_b, x.n AS n_x, y.n AS n_y, count(l.id) AS n
  FROM (SELECT {a} AS v, count(*) AS n FROM latest GROUP BY 1) x
  CROSS JOIN (SELECT {b} AS v, count(*) AS n FROM latest GROUP BY 1) y
  LEFT JOIN latest l ON l.{a} IS NOT DISTINCT FROM x.v AND l.{b} IS NOT DISTINCT FROM y.v
  GROUP BY x.v, y.v, x.n, y.n"""
    for i, a in enumerate(sorted(CATEGORICAL_COLUMNS)) for b in sorted(CATEGORICAL_COLUMNS)[i + 1:]) + """
), sizes AS (
  SELECT column_a, column_b, sum(n) AS total, sum((n - n_x * n_y / t) ** 2 / (n_x * n_y / t)) AS chi_square
  FROM pairs, (SELECT count(*) AS t FROM latest) GROUP BY ALL
), widths AS (
""" + "\nUNION ALL\n".join(
    f"  SELECT '{c}' AS name, count(DISTINCT {c}) + CAST(count(*) > count({c}) AS INT) AS n FROM latest"
    for c in CATEGORICAL_COLUMNS) + """
)
SELECT column_a, column_b, a.n AS n_a, b.n AS n_b, chi_square,
       CASE WHEN least(a.n, b.n) > 1 THEN sqrt(chi_square / (total * (least(a.n, b.n) - 1))) END AS cramers_v
FROM sizes JOIN widths a ON a.name = column_a JOIN widths b ON b.name = column_b
"""

ARRESTS_AS_OF_MONTH_END_SQL = f"""
WITH versions AS (
  SELECT DISTINCT id, {_UPDATED} AS updated, arrest, primary_type FROM crime_records WHERE id <> 'ID' AND {_UPDATED} IS NOT NULL
), ends AS (
  SELECT last_day(CAST(unnest(generate_series(date_trunc('month', min(updated)), max(updated), INTERVAL 1 MONTH)) AS DATE)) AS as_of
  FROM versions
), known AS (
  SELECT as_of, arrest, primary_type FROM ends JOIN versions ON updated < as_of + INTERVAL 1 DAY
  QUALIFY row_number() OVER (PARTITION BY as_of, id ORDER BY updated DESC) = 1
)
SELECT as_of, arrest, primary_type, count(*) AS n FROM known GROUP BY ALL
"""

CATEGORICAL_PAIR_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{a}' AS column_a, '{b}' AS column_b, {a} AS value_a, {b} AS value_b, count(*) AS n "
    f"FROM crime_records GROUP BY {a}, {b}"
    for i, a in enumerate(sorted(CATEGORICAL_COLUMNS)) for b in sorted(CATEGORICAL_COLUMNS)[i + 1:])


def _describe_sql(table: str, columns: list[str]) -> str:
    return (f"SELECT CAST({len(columns)} AS BIGINT) AS n_columns, count(*) AS n_rows, "
            f"'{', '.join(columns)}' AS header, "
            f"'Data set dimensions: {len(columns)} columns x ' || count(*) || ' rows' AS summary FROM {table}")


CRIME_DESCRIBE_SQL = _describe_sql("crime_records", list(CRIME_TABLE_COLUMNS))
LINEITEM_DESCRIBE_SQL = _describe_sql("lineitem", ["l_orderkey", "l_partkey", "l_suppkey", "l_linenumber",
                                                    "l_quantity", "l_extendedprice", "l_discount", "l_tax",
                                                    "l_returnflag", "l_linestatus", "l_shipdate"])

PART_BRAND_TYPE_TOP20_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, p_brand ASC NULLS FIRST, p_type ASC NULLS FIRST) AS INTEGER) AS rank,
       p_brand, p_type, n
FROM (SELECT p_brand, p_type, count(*) AS n FROM part GROUP BY 1, 2)
ORDER BY rank LIMIT 20
"""

ORDERS_BREAKDOWN_COUNTS_SQL = """
SELECT ['o_orderstatus'] AS columns, [o_orderstatus] AS key, count(*) AS n FROM orders GROUP BY o_orderstatus
UNION ALL
SELECT ['o_orderpriority'], [o_orderpriority], count(*) FROM orders GROUP BY o_orderpriority
UNION ALL
SELECT ['o_orderpriority', 'o_orderstatus'], [o_orderpriority, o_orderstatus], count(*)
FROM orders GROUP BY o_orderpriority, o_orderstatus
"""
