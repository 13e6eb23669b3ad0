import glob
import os

import pytest

from freqtab.names import storage_name
from freqtab.plans import reporting as rp
from freqtab.sinks.storage import ParquetSink
from tests.oracle import assert_same_rows

CASES = [
    (rp.report_lines_location_type, rp.LOCATION_TYPE_REPORT_SQL),
    (rp.report_lines_primary_type, rp.PRIMARY_TYPE_REPORT_SQL),
    (rp.documents_lang_source_report, rp.DOCUMENTS_LANG_SOURCE_REPORT_SQL),
    (rp.storage_rows_location_type, rp.LOCATION_TYPE_STORAGE_ROWS_SQL),
    (rp.storage_label_collisions, rp.STORAGE_LABEL_COLLISIONS_SQL),
    (rp.save_primary_type_counts, rp.PRIMARY_TYPE_STORAGE_ROWS_SQL),
    (rp.save_location_type_counts, rp.LOCATION_TYPE_STORAGE_ROWS_SQL),
    (rp.save_all_breakdowns, rp.SAVED_BREAKDOWN_ROWS_SQL),
    (rp.run_report, rp.RUN_REPORT_SQL),
    (rp.export_report_text, rp.EXPORTED_REPORTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_sql(spark, sf01, job, sql):
    assert_same_rows(job(spark, sf01), sf01, sql)


@pytest.mark.parametrize("job,sql", CASES[:3], ids=[j.__name__ for j, _ in CASES[:3]])
def test_matches_sql_on_odd_rows(spark, data_root, job, sql):
    odd = f"{data_root}/odd"
    assert_same_rows(job(spark, odd), odd, sql)


def test_saving_twice_replaces(spark, sf01, scratch):
    sink = ParquetSink(scratch)
    first = rp.save_primary_type_counts(spark, sf01, sink).count()
    again = rp.save_primary_type_counts(spark, sf01, sink)
    assert again.count() == first
    assert os.path.isdir(os.path.join(scratch, "primary_type"))


def test_report_text_files_in_order(spark, sf01, scratch):
    lines = rp.run_report(spark, sf01, ParquetSink(f"{scratch}/db"), f"{scratch}/report")
    parts = sorted(p for p in os.listdir(f"{scratch}/report") if p.startswith("part-"))
    text = []
    for p in parts:
        with open(os.path.join(scratch, "report", p)) as f:
            text += f.read().split("\n")[:-1]
    want = [r.line for r in lines.orderBy("line_no").collect()]
    assert text == want
    assert want[-1].endswith(" records saved to db!")


def test_each_exported_report_is_one_file(spark, sf001, scratch):
    rows = rp.export_report_text(spark, sf001, scratch).collect()
    for report in {r.report for r in rows}:
        parts = glob.glob(f"{scratch}/{storage_name(report.split(' x '))}/part-*")
        assert len(parts) == 1
        with open(parts[0], encoding="utf-8", newline="\n") as file:
            assert file.read().split("\n")[:-1] == [r.line for r in sorted(rows, key=lambda r: r.line_no) if r.report == report]
