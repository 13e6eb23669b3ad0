"""Learned operators: held-out accuracy, defined results for odd rows, and models against plain formulas."""

import math
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from freqtab.llm import class_model, queries, quality_classifier, toxicity, url_filter, weak_supervision

# Made up for the tests: null, empty, blank, very long and repeated texts, and a column that clashes with results.
ODD_TEXTS = [None, "", " \n\t", "one", "Éa  b\nÉa  b\n" * 3000, "a b c d", "a b c d", "x" * 5000]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(k, text, f"s{k % 3}" if k else None, 0.5) for k, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, score double")


@pytest.mark.parametrize("query, label, least", [
    (queries.score_document_quality, "quality", 0.97), (queries.score_document_toxicity, "toxic", 0.95)])
def test_held_out_accuracy(spark, data_root, query, label, least):
    folder = f"{data_root}/sf0.1"
    held_out = query(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    right, total = held_out.agg(F.sum((F.col("predicted") == F.col(label)).cast("int")), F.count("*")).first()
    assert right / total >= least


@pytest.mark.parametrize("fit, score", [
    (quality_classifier.fit_quality_model, quality_classifier.quality_score),
    (toxicity.fit_toxicity_model, toxicity.toxicity_score)])
def test_classifiers_score_odd_texts_with_and_without_labels(spark, odd_docs, fit, score):
    some = spark.createDataFrame([(k, k % 2) for k in range(8)], "doc_id long, label int")
    for labels in (some, some.limit(0)):
        model = fit(odd_docs, labels, label_col="label")
        scores = [r[0] for r in odd_docs.select(score(odd_docs, model)).collect()]
        assert all(0 <= s <= 1 for s in scores) and scores[0] == scores[1]
        assert scores[5] == pytest.approx(scores[6])
        assert odd_docs.limit(0).select(score(odd_docs, model)).count() == 0


def test_network_gradients_match_differences():
    model = toxicity.ToxicityModel()
    model.p = {name: value.astype(np.float64) for name, value in model.p.items()}
    windows = toxicity.Windows([b"a few words to read", b"", b"word " * 40])
    target = np.array([1, 0, 1])

    def loss():
        odds = model.forward(windows)[0]
        return float((np.logaddexp(0, odds) - target * odds).sum())

    odds, kept = model.forward(windows)
    slopes = model.gradients(windows, kept, 1 / (1 + np.exp(-odds)) - target)
    for name, value in model.p.items():
        at = np.unravel_index(np.argmax(np.abs(slopes[name])), slopes[name].shape)
        middle = value[at]
        value[at] = middle + 1e-3
        above = loss()
        value[at] = middle - 1e-3
        assert slopes[name][at] == pytest.approx((above - loss()) / 2e-3, rel=0.02, abs=1e-4)
        value[at] = middle


def test_class_model_counts_and_beats_single_words(spark, sf01):
    scored = {r.doc_id: r for r in queries.score_with_class_model(spark, sf01).collect()}
    texts = {r.doc_id: class_model.tokens_of((r.text or "").encode()) for r in spark.read.parquet(f"{sf01}/documents.parquet").collect()}
    counts = Counter(t for k, tokens in texts.items() if crc32(str(k).encode()) % 10 for t in tokens)
    total = sum(counts.values())
    for k, tokens in texts.items():
        row = scored[k]
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in tokens)
        assert row.base_score == pytest.approx(base)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(counts[t] > 0 for t in tokens), total)
    held_out = [r for r in scored.values() if r.held_out]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_class_model_matches_its_formula(spark, odd_docs):
    """Scores from a plain count of steps and words, given the classes that the model found; chunks make no difference."""
    everything = odd_docs.withColumn("held_out", F.col("doc_id") == 5)
    rows = {r.doc_id: r for r in class_model.class_model_scores(everything, ~F.col("held_out"), ["doc_id"], n_classes=1, n_frequent=3, n_endings=4).collect()}
    tokens = {k: class_model.tokens_of((text or "").encode()) for k, text in enumerate(ODD_TEXTS)}
    counts = Counter(t for k, words in tokens.items() if k != 5 for t in words)
    total = sum(counts.values())
    for k, words in tokens.items():
        # With one class, every step is certain.
        want = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in words)
        assert rows[k].score == pytest.approx(want) and rows[k].base_score == pytest.approx(want)
        assert (rows[k].n_tokens, rows[k].n_known, rows[k].train_tokens) == (len(words), sum(counts[t] > 0 for t in words), total)


def test_class_model_of_no_rows_is_empty(spark, odd_docs):
    assert class_model.class_model_scores(odd_docs.limit(0), F.lit(True), ["doc_id"], n_frequent=3, n_endings=4).count() == 0
    untrained = class_model.class_model_scores(odd_docs, F.lit(None).cast("boolean"), ["doc_id"], n_frequent=3, n_endings=4).collect()
    assert len(untrained) == len(ODD_TEXTS) and all(math.isfinite(r.score) and r.n_known == 0 for r in untrained)


def test_rare_words_have_the_class_of_their_neighbours(spark):
    # Made up for the test: words with one ending, ten that stand where "cat" does and ten where "run" does.
    rows = [(0, f"the n{k}xyz will v{k}xyz") for k in range(10)] * 2 + [(0, "the cat will run")] * 40
    rows += [(1, "the n3xyz will v4xyz"), (2, "the v3xyz will n4xyz")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scored = class_model.class_model_scores(docs, F.col("doc_id") == 0, ["doc_id"], n_classes=6, n_frequent=5, n_endings=1)
    score = {r.doc_id: r.score for r in scored.collect()}
    assert score[1] > score[2] + 1


def test_exchange_goes_on_until_no_unit_moves():
    pairs = np.random.default_rng(5).integers(0, 30, (60, 60)).astype(float)
    label = class_model.exchange_classes(pairs, 6)
    assert (label == class_model.exchange_classes(pairs, 6, sweeps=1000)).all()
    assert (label != class_model.exchange_classes(pairs, 6, sweeps=4)).any()


def test_exchange_ends_where_no_single_move_helps():
    pairs = np.random.default_rng(3).integers(0, 30, (12, 12)).astype(float)

    def likelihood(label):
        table = np.eye(3)[label].T @ pairs @ np.eye(3)[label]
        weigh = lambda x: (x * np.log(np.maximum(x, 1))).sum()
        return weigh(table) - weigh(table.sum(axis=0)) - weigh(table.sum(axis=1))

    label = class_model.exchange_classes(pairs, 3, sweeps=50)
    for unit in range(12):
        for other in range(3):
            moved = label.copy()
            moved[unit] = other
            assert likelihood(moved) <= likelihood(label) + 1e-5


def test_text_statistics_match_a_plain_count(spark, odd_docs):
    import re
    got = {r.doc_id: r.stats for r in weak_supervision.text_statistics(odd_docs).select("doc.doc_id", "stats").collect()}
    for k, text in enumerate(ODD_TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [x for x in (text or "").split("\n") if x.strip(" \t\v\f\r")]
        windows = list(zip(words, words[1:], words[2:]))
        seen = Counter(windows)
        repeated = {at + d for at, w in enumerate(windows) if seen[w] > 1 for d in range(3)}
        assert (got[k].n_words, got[k].word_chars, got[k].n_dup_lines, got[k].n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))


def test_votes_are_weighed_by_agreement(spark, odd_docs):
    voted = weak_supervision.text_statistics(odd_docs).withColumns(weak_supervision.quality_votes())
    rules = list(weak_supervision.quality_votes())
    posterior = weak_supervision.fit_votes(voted, rules)
    scores = {r[0]: r[1] for r in voted.select("doc.doc_id", posterior).collect()}
    assert scores[4] < 0.5 and scores[0] == scores[1]
    assert weak_supervision.fit_votes(voted.limit(0), rules, steps=1) is not None


def test_rules_decide_urls_and_models_the_rest(spark):
    # Addresses made up for the test.
    urls = [(1, "http://A.Example.net/en/x?q"), (2, "http://a.example.net/de/"), (3, None), (4, "no-scheme.net/"),
            (5, "http://b.org/fr/1#t"), (6, "http://borg/fr/"), (7, "x://net"), (8, "http://b.org/fr/1#t")]
    rows = {r.page_id: r for r in url_filter.judge_urls(
        spark.createDataFrame(urls, "page_id long, url string"), queries.URL_RULES).collect()}
    assert [rows[k].rule for k in range(1, 9)] == ["example.net/en/", "net/", None, None, "org/fr/", None, None, "org/fr/"]
    assert (rows[1].host, rows[1].path, rows[1].verdict) == ("a.example.net", "/en/x", "allow")
    assert (rows[3].host, rows[3].path, rows[4].host) == ("", "", "") and rows[2].verdict == "block"
    judge = url_filter.UrlJudge([(f"h{k}", f"host{k}/page/{k}") for k in range(60)], [(f"c{k}", f"cheap{k}/pills/{k}") for k in range(60)])
    assert judge.ratio("cheap77/pills/7") > judge.threshold > judge.ratio("host77/page/7")


@pytest.mark.parametrize("host", ["www.{}.example.org", "{}.net", "www.same.org"])
def test_models_block_urls_whatever_the_hosts_are(spark, host):
    # Addresses made up for the test: bare hosts, hosts that differ in their second label only, and a single one.
    rows = [(k, f"http://{host.format(f'site{k}')}/{kind}/{word}/{k}") for k in range(400)
            for kind, word in [("good", "garden-notes") if k % 2 else ("bad", "cheap-pills")]]
    rows += [(1000 + k, f"http://{host.format(f'other{k}')}/new/{word}/{k}") for k, word in enumerate(["cheap-pills", "garden-notes"] * 20)]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    split = pages.select("page_id", url_filter.url_host(F.col("url")).alias("host"), url_filter.url_path(F.col("url")).alias("path"))
    split = split.withColumns({"text": url_filter.judged_text(F.col("host"), F.col("path")),
                               "ruled": F.when(F.col("path").startswith("/good"), "allow").when(F.col("path").startswith("/bad"), "block")})
    judge = url_filter.fit_url_judge(split, "text", "host", "ruled")
    new = split.where("ruled IS NULL").withColumn("ratio", url_filter.url_ratio(split, judge, F.col("text"))).collect()
    blocked = {r.page_id for r in new if r.ratio > judge.threshold}
    assert {r.page_id for r in new if "pills" in r.path} == blocked


def test_long_texts_score_as_in_one_piece(monkeypatch):
    rng = np.random.default_rng(7)
    words = [bytes(rng.integers(97, 123, n).astype(np.uint8)) for n in rng.integers(1, 9, 300)]
    text = b" ".join(words[k] for k in rng.integers(0, 300, 3000)) + b" \n same same same"
    labels = np.arange(40) % 2
    texts = [b" ".join(words[k] for k in rng.integers(label * 100, label * 100 + 150, 60)) for label in labels]
    for module, model, limit in ((quality_classifier, quality_classifier.train_quality(texts, labels), "BATCH_BYTES"),
                                 (toxicity, toxicity.train_toxicity(texts, labels, reads=200), "SCORED_BYTES")):
        whole = model.score([b"first", text, None])
        monkeypatch.setattr(module, limit, 100)
        monkeypatch.setattr(module, "SECTION_WORDS", 160)
        assert model.score([b"first", text, None]) == pytest.approx(whole, abs=1e-6)


def test_length_alone_makes_no_text_toxic(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet") for name in ("documents", "labels"))
    held_out = queries.id_remainder(5) == 0
    model = toxicity.fit_toxicity_model(docs, labels.where(~held_out))
    clean = [r.text.encode() for r in docs.join(labels.where(held_out & (F.col("toxic") == 0)), "doc_id").where("text IS NOT NULL").orderBy("doc_id").collect()]
    alone = model.score(clean)
    quiet = [text for text, score in zip(clean, alone) if score < 0.05]
    joined, n = [], 0
    while n < 100_000:
        joined.append(quiet[len(joined) % len(quiet)])
        n += len(joined[-1].split())
    assert len(quiet) > 0.9 * len(clean) and model.score([b" ".join(joined)])[0] < 0.2
