import pytest

from freqtab.plans import counting as c
from tests.oracle import assert_same_rows

ORDERED = [
    (c.count_by_primary_type, c.PRIMARY_TYPE_COUNTS_SQL),
    (c.count_by_location_and_type, c.LOCATION_TYPE_COUNTS_SQL),
    (c.count_by_arrest_and_type, c.ARREST_TYPE_COUNTS_SQL),
    (c.count_by_district_type_arrest, c.DISTRICT_TYPE_ARREST_COUNTS_SQL),
    (c.count_by_block_and_type, c.BLOCK_TYPE_COUNTS_SQL),
    (c.orders_priority_status_counts, c.ORDERS_PRIORITY_STATUS_COUNTS_SQL),
    (c.lineitem_status_flag_counts, c.LINEITEM_STATUS_FLAG_COUNTS_SQL),
    (c.lineitem_part_supplier_counts, c.LINEITEM_PART_SUPPLIER_COUNTS_SQL),
    (c.events_type_counts, c.EVENT_TYPE_COUNTS_SQL),
    (c.normalized_count_by_type, c.NORMALIZED_TYPE_COUNTS_SQL),
    (c.count_by_month_and_type, c.MONTH_TYPE_COUNTS_SQL),
    (c.top_location_type_pairs, c.TOP_LOCATION_TYPE_PAIRS_SQL),
    (c.count_by_type_latest_versions, c.LATEST_VERSION_TYPE_COUNTS_SQL),
    (c.part_brand_type_top20, c.PART_BRAND_TYPE_TOP20_SQL),
    (c.count_current_by_location_and_type, c.CURRENT_LOCATION_TYPE_COUNTS_SQL),
]

UNORDERED = [
    (c.top_types_per_district, c.TOP_TYPES_PER_DISTRICT_SQL),
    (c.count_every_crime_column, c.EVERY_COLUMN_COUNTS_SQL),
    (c.count_many_breakdowns, c.CRIME_BREAKDOWN_COUNTS_SQL),
    (c.count_categorical_pairs, c.CATEGORICAL_PAIR_COUNTS_SQL),
    (c.orders_count_many, c.ORDERS_BREAKDOWN_COUNTS_SQL),
    (c.describe_crime_records, c.CRIME_DESCRIBE_SQL),
    (c.describe_lineitem, c.LINEITEM_DESCRIBE_SQL),
]


@pytest.mark.parametrize("job,sql", ORDERED, ids=[j.__name__ for j, _ in ORDERED])
def test_ordered_counts_match_sql(spark, sf01, job, sql):
    assert_same_rows(job(spark, sf01), sf01, sql, ordered=True)


@pytest.mark.parametrize("job,sql", UNORDERED, ids=[j.__name__ for j, _ in UNORDERED])
def test_counts_match_sql(spark, sf01, job, sql):
    assert_same_rows(job(spark, sf01), sf01, sql)


@pytest.mark.parametrize("job,sql", ORDERED[:3], ids=[j.__name__ for j, _ in ORDERED[:3]])
def test_odd_tables(spark, data_root, job, sql):
    odd = f"{data_root}/odd"
    assert_same_rows(job(spark, odd), odd, sql, ordered=True)
