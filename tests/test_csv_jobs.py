"""The CSV line jobs against a direct Python model of their rules, on the real line tables."""

from collections import defaultdict

import pytest

from freqtab.names import CRIME_COLUMNS
from freqtab.plans import csv_ingest as ci
from tests.oracle import split_at_free_commas

WS = "".join(chr(i) for i in range(0x21))
NAMES = [h for _, h in CRIME_COLUMNS]
COLS = [c for c, _ in CRIME_COLUMNS]


def files(spark, base):
    by_file = defaultdict(list)
    for r in spark.read.parquet(f"{base}/crime_csv_lines.parquet").collect():
        by_file[r.file_name].append((r.line_no, r.line))
    return {f: sorted(v) for f, v in by_file.items()}


def vfields(line):
    return [x.strip(WS) for x in split_at_free_commas(line)]


def sfields(line):
    out = []
    for x in split_at_free_commas(line):
        x = x.strip(WS)
        if len(x) >= 2 and x[0] == '"' and x[-1] == '"':
            x = x[1:-1].replace('""', '"')
        out.append(x if x != "" else None)
    return out


def header_ok(h):
    return sorted(h) == sorted(NAMES)


def model_verbatim(fs):
    rows, refused = set(), set()
    for f, lines in fs.items():
        head = vfields(lines[0][1])
        for no, line in lines[1:]:
            v = vfields(line)
            if v[0] == head[0]:
                continue
            elif line.count('"') % 2:
                refused.add((f, no, "odd_quotes"))
            elif len(v) > len(head):
                refused.add((f, no, "too_many_fields"))
            elif not header_ok(head):
                refused.add((f, no, "bad_header"))
            else:
                cells = dict(zip(head, v))
                rows.add((f, no) + tuple(cells.get(n) for n in NAMES))
    return rows, refused


def model_standard(fs):
    rows = set()
    for f, lines in fs.items():
        head = sfields(lines[0][1])
        if not header_ok(head):
            continue
        for no, line in lines[1:]:
            if line.strip(WS) == "" or line.count('"') % 2:
                continue
            s = sfields(line)
            if s == head:
                continue
            cells = dict(zip(head, s))
            rows.add((f, no) + tuple(cells.get(n) for n in NAMES))
    return rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_root):
    return f"{data_root}/{request.param}"


def test_verbatim_ingest_and_quarantine(spark, base):
    rows, refused = model_verbatim(files(spark, base))
    got = {tuple(r) for r in ci.ingest_csv_verbatim(spark, base).select("file_name", "line_no", *COLS).collect()}
    assert got == rows
    got_refused = {(r.file_name, r.line_no, r.reason) for r in ci.quarantine_bad_csv_lines(spark, base).collect()}
    assert got_refused == refused


def test_standard_ingest(spark, base):
    got = {tuple(r) for r in ci.ingest_csv_standard(spark, base).select("file_name", "line_no", *COLS).collect()}
    assert got == model_standard(files(spark, base))


def test_describe_dataset(spark, base):
    fs = files(spark, base)
    head = vfields(fs[min(fs)][0][1])
    n_rows = sum(1 for lines in fs.values() for _, line in lines if vfields(line)[0] != head[0])
    r = ci.describe_csv_dataset(spark, base).first()
    assert (r.n_columns, r.n_rows, r.header) == (len(head), n_rows, ", ".join(head))


def test_split_records(spark, base):
    fs = files(spark, base)
    got = {(r.file_name, r.line_no): (list(r.fields), r.n_fields) for r in ci.split_csv_records(spark, base).collect()}
    for f, lines in fs.items():
        for no, line in lines:
            pieces = split_at_free_commas(line)
            assert got[(f, no)] == (pieces, len(pieces))


def test_ingest_keeps_refused_lines_with_their_reason(spark, sf01, scratch):
    ci.ingest_csv_verbatim(spark, sf01, f"{scratch}/ingest")
    refused = ci.read_refused(spark, f"{scratch}/ingest").collect()
    assert refused and sorted(refused) == sorted(ci.quarantine_bad_csv_lines(spark, sf01).collect())


def test_validation_counts_match_a_plain_count(spark, base):
    got = {r.file_name: r for r in ci.validate_csv_files(spark, base).collect()}
    for f, lines in files(spark, base).items():
        head, rest = vfields(lines[0][1]), [line for _, line in lines[1:]]
        filled = [vfields(line) for line in rest if line.strip(WS)]
        n_blank, n_header = len(rest) - len(filled), sum(v == head for v in filled)
        want = (header_ok(head), len(lines), n_blank, n_header, sum(len(v) < len(head) for v in filled), sum(len(v) > len(head) for v in filled),
                sum(line.count('"') % 2 for _, line in lines), len(rest) - n_blank - n_header, all(line.endswith("\r") for _, line in lines))
        r = got[f]
        assert (r.header_ok, r.n_lines, r.n_blank, r.n_header, r.n_short, r.n_long, r.n_odd_quotes, r.n_data, r.crlf) == want
