"""Exact operators against brute force and round trips."""

import os
import random
import re
import time
from zlib import crc32

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from freqtab.llm import components, decontamination, mixing, queries, secrets, simhash, token_records


def test_near_groups_match_all_pairs():
    rng = np.random.default_rng(0)
    for radius in range(4):
        values = rng.integers(0, 2**64, 5, dtype=np.uint64)[rng.integers(0, 5, 200)]
        for _ in range(3):
            values = values ^ (np.uint64(1) << rng.integers(0, 64, 200, dtype=np.uint64))
        group = np.sort(rng.integers(0, 4, 200))
        a, b = np.nonzero((np.bitwise_count(values[:, None] ^ values[None]) <= radius) & (group[:, None] == group[None]))
        assert (simhash.near_groups(values, group, radius, step=100) == simhash.lowest_labels(200, a, b)).all()


def test_links_survive_cut_buckets(spark):
    rng = np.random.default_rng(1)
    values = np.unique(np.uint64(12345) ^ (np.uint64(1) << rng.integers(0, 12, 300, dtype=np.uint64))
                       ^ (np.uint64(1) << rng.integers(0, 64, 300, dtype=np.uint64)))
    rows = spark.createDataFrame([(int(v), k) for k, v in enumerate(values.view(np.int64))], "value long, node long")
    found = components.connected_components(simhash.near_links(rows, "value", "node", 2, block_rows=16), "a", "b")
    got = np.arange(len(values))
    for r in found.collect():
        got[r.node] = r.component
    a, b = np.nonzero(np.bitwise_count(values[:, None] ^ values[None]) <= 2)
    assert (got == simhash.lowest_labels(len(values), a, b)).all()


def test_near_duplicates_of_odd_texts(spark):
    # Made up for the test: texts without words link to each other, copies share a group.
    docs = spark.createDataFrame([(5, None, 1), (4, "", 1), (9, "a b c d", 1), (7, "A b  C d", 1), (None, "a b c d", 1)],
                                 "doc_id long, text string, component_id int")
    rows = {r.doc_id: r for r in simhash.near_duplicate_groups(docs).collect()}
    assert rows[5].fingerprint == "0" * 16 and rows[5].component_id == 4
    assert rows[9].component_id == rows[7].component_id == rows[None].component_id == 7
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 60).select((F.col("id") + 1).alias("a"), F.col("id").alias("b"))
    got = components.connected_components(links.union(links), "a", "b").collect()
    assert len(got) == 59 and {r.component for r in got} == {1}


@pytest.mark.parametrize("section_bytes", [1 << 20, 60])
def test_passages_match_plain_search(spark, section_bytes):
    # Texts and items made up for the test.
    items = [(1, "a b c d e f g h i j k l"), (2, "short one"), (3, None), (None, "a b c"), (4, "..."), (2, "short one")]
    texts = ["x A b, c d e f g h i j k y", "short\none two short one", None, "", "b c d e f g h i j", "a b c d e f g h i j k l " * 300]
    found = decontamination.find_passages(
        spark.createDataFrame(list(enumerate(texts)), "found long, text string"),
        spark.createDataFrame(items, "item_id long, text string"), section_bytes=section_bytes)
    got = {r.doc.found: r.found for r in found.collect()}
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    for k, text in enumerate(texts):
        seen, hit, names = words(text), set(), set()
        for item, body in items:
            want = words(body) if item else []
            for at in range(max(0, len(want) - 9) or bool(want)):
                window = want[at:at + 10]
                for begin in range(len(seen) - len(window) + 1):
                    if seen[begin:begin + len(window)] == window:
                        hit |= set(range(begin, begin + len(window)))
                        names.add(str(item))
        assert (got[k].n_words, got[k].n_hit, got[k].items) == (len(seen), len(hit), sorted(names))


def test_mix_reaches_its_targets(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    rows = queries.mix_documents(spark, sf01).collect()
    assert len(rows) == docs.count()
    by_source = {r.doc_id: r.source for r in docs.collect()}
    taken, target, size = {}, {}, {}
    for r in rows:
        source = by_source[r.doc_id]
        taken[source] = taken.get(source, 0) + r.taken
        target[source], size[source] = r.target, r.source_size
        assert r.taken in (0, r.size, 2 * r.size) and r.positions == sorted(r.positions)
        assert all(0 <= p <= 1 for p in r.positions)
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    longest = max(r.size for r in rows)
    for source in target:
        assert target[source] <= 2 * size[source] + 1e-6 and abs(taken[source] - target[source]) <= longest
    free = sorted(s for s in target if target[s] < 2 * size[s] - 1e-6)
    weight = dict(zip(sorted(target), [5, 2, 1] * len(target)))
    assert len({round(target[s] / weight[s], 3) for s in free}) <= 1


def test_mix_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 0), (1, None, 0), (2, "a", 10), (None, "a", 10), (3, "b", 30)], "target long, source string, size long")
    mixed = mixing.mix_sources(docs, "size", mixing.cyclic_weights(docs))
    assert mixed.count() == 5 and mixed.agg(F.sum("taken")).first()[0] in range(60, 91)
    assert mixing.in_training_order(mixed).columns == docs.columns
    assert mixing.mix_sources(docs.limit(0), "size", mixing.cyclic_weights(docs.limit(0))).count() == 0


def test_token_records_round_trip(spark, scratch):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_NAME)
    direct = Tokenizer.from_file(file)
    texts = [None, "", "It's WE'LL, a..b 12 <|endoftext|>x <|ENDOFTEXT|>", "été ÉTÉ!! İstanbul İ. ΣΑΣ ẖ H̱ ½ 한 ᄒ\u0085b", "word, " * 9000, "same", "same"]
    docs = spark.createDataFrame([(9 - k, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, offset int")
    token_records.write_token_records(docs.repartition(3), f"{scratch}/t", file, end_id=1)
    index = token_records.read_index(spark, f"{scratch}/t")
    start = 0
    spans = {r.id: r for r in token_records.token_spans(spark, f"{scratch}/t").collect()}
    read = {r.id: r.tokens for r in token_records.read_token_records(index.orderBy(F.rand(1)), f"{scratch}/t").collect()}
    for doc_id, text, _ in sorted(docs.collect()):
        ids = np.array(direct.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        assert np.frombuffer(read[doc_id], "<u4").tolist() == ids.tolist()
        assert (spans[doc_id].start, spans[doc_id].n_tokens, spans[doc_id].ids_crc32) == (start, len(ids), crc32(ids.tobytes()))
        start += len(ids)
    token_records.write_token_records(docs.limit(0), f"{scratch}/none", file)
    assert token_records.token_spans(spark, f"{scratch}/none").count() == 0


def test_changed_record_is_refused():
    record = token_records.frame(b"\1\0\2\0")
    assert token_records.unframe(record) == b"\1\0\2\0"
    for k in range(len(record)):
        with pytest.raises(token_records.CorruptRecord):
            token_records.unframe(record[:k] + bytes([record[k] ^ 1]) + record[k + 1:])


def test_secrets_by_ownership(spark):
    # Keys made up for the test.
    live, copied = "Zx9Kq2Lm7Rt4Vb8Nc3Hd", "Qw5Er6Ty7Ui8Op9As0Df"
    rows = [(1, f"é Password: 'abcd1234' {live}", "o1"), (2, f"see {copied} AKIAABCDEFGHIJKL", "o1"), (3, f"see {copied}", "o2"),
            (4, None, None), (5, "ab" * 16 + " token=short", "o2")]
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in secrets.secret_spans(
        spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert got == {1: [("assign", 2, 21), ("owned", 23, 43)], 2: [("access", 25, 41)], 3: [], 4: [], 5: [("hex", 0, 32)]}


def test_copies_of_a_text_do_not_share_its_secrets(spark):
    # Keys made up for the test: one in a copied text and another of its first owner, one in many texts of a single owner.
    live, example = "Zx9Kq2Lm7Rt4Vb8Nc3Hd", "Qw5Er6Ty7Ui8Op9As0Df"
    rows = [(1, f"deploy {live}", "o2"), (2, f"deploy {live}", "o1"), (3, f"deploy {live}", None), (4, f"again {live}", "o2")]
    rows += [(k, f"page {k} shows {example}", "o3") for k in range(10, 30)]
    got = {r.doc_id: [(s.kind, s.n_repos, s.n_owners) for s in r.spans] for r in secrets.secret_spans(
        spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert got == {k: [("owned", 2, 1)] if k < 10 else [] for k, _, _ in rows}


def test_pipeline_keeps_clean_documents(spark, sf01):
    import corpus_pipeline

    index = corpus_pipeline.run(spark, sf01)
    assert index.select("doc_id").distinct().count() > 500


def test_one_document_of_each_group_stays(spark, scratch):
    import corpus_pipeline

    # Made up for the test: copies with null and repeated ids, and texts without words.
    copy = "one two three four five six"
    rows = [(1, copy), (1, copy), (None, copy), (None, copy), (5, copy), (6, "something else that stands alone here"), (7, None), (None, "")]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(f"{scratch}/docs")
    kept = corpus_pipeline.keep_one_of_each_group(spark, spark.read.parquet(f"{scratch}/docs"), scratch).collect()
    assert sorted((r.text or "")[:9] for r in kept) == ["", "one two t", "something"]


def test_pipeline_of_no_documents(spark, sf001, scratch):
    import corpus_pipeline

    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{sf001}/{name}.parquet").limit(0).write.parquet(f"{scratch}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0


@pytest.mark.parametrize("width", [1, 3])
def test_fingerprints_match_their_definition(monkeypatch, width):
    monkeypatch.setattr(simhash, "SHINGLES_AT_ONCE", 7)
    # Made up for the test: few words, one shingle, ties between set and unset bits, repeats.
    for text in ("", "One", "a b", "A b c", "a b c d", "é É x\ty\n" * 9, "same same same same same"):
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text))
        shingles = [" ".join(words[k:k + width]) for k in range(max(len(words) - width + 1, bool(words)))]
        hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.text_fingerprint(text.encode(), width) == want


def test_base_secrets_match_plain_patterns():
    # Keys made up for the test: all kinds, overlapping, too short, repeated, after characters of several bytes.
    draw = random.Random(2)
    parts = ["password", "API_KEY", "apikey", "ToKen", '"', "'", " ", "  ", ":", "=", "abcd1234", "a.b-c_d/e+f=", "AKIA", "ABCDEFGHIJKL", "AKIAABCDEFGHIJKL9",
             "0123456789abcdef" * 2, "deadbeef", "é", "\n", "Zx9Kq2Lm7Rt4Vb8Nc3Hd"]
    patterns = {"assign": r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", "access": "AKIA[A-Z0-9]+", "hex": "[0-9a-f]+"}
    for _ in range(2000):
        text = "".join(draw.choices(parts, k=draw.randint(0, 12)))
        want = [(kind, m.start(), m.end()) for kind, pattern in patterns.items() for m in re.finditer(pattern, text)
                if (len(m[2]) >= 8 if kind == "assign" else len(m[0]) >= (16 if kind == "access" else 32))]
        found = [s[:3] for s in secrets.find_secrets(text.encode())]
        assert [s for s in found if s[0] != "owned"] == sorted(want, key=lambda s: (s[1], secrets.KINDS.index(s[0])))
        for _, start, end in [s for s in found if s[0] == "owned"]:
            assert all(end <= a or b <= start for _, a, b in want)


def test_text_full_of_keys_takes_time_in_proportion():
    # Made up for the test: many base finds and candidates in one text.
    text = b"token=abcd1234 Zx9Kq2Lm7Rt4Vb8Nc3Hd " * 30_000
    begun = time.process_time()
    assert len(secrets.find_secrets(text)) == 60_000
    assert time.process_time() - begun < 20


def test_records_keep_the_order_of_training(spark, sf01, scratch):
    import corpus_pipeline

    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    mixed = corpus_pipeline.mix_to_weights(spark, docs, sf01).repartitionByRange(5, "doc_id").sortWithinPartitions(F.desc("n_chars"), "doc_id")
    mixed.write.parquet(f"{scratch}/mixed")
    parts = sorted(spark.read.parquet(f"{scratch}/mixed").inputFiles())
    stored = [r.doc_id for part in parts for r in spark.read.parquet(part).coalesce(1).select("doc_id").collect()]
    index = corpus_pipeline.write_records(spark, spark.read.parquet(f"{scratch}/mixed"), sf01)
    assert len(parts) == 5 and [r.doc_id for r in index.orderBy("file", "offset").collect()] == stored
