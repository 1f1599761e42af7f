"""URL rules, licence notices, languages, quality and text probabilities."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from kestrel.llm import queries
from kestrel.llm.context_mixing import (
    BUCKETS,
    CONTEXTS,
    GATES,
    Model,
    byte_code,
    count_beginnings,
    refined,
    score_texts,
    vocabulary_part,
)
from kestrel.llm.language_cnn import fit_languages, identify_languages
from kestrel.llm.license_notices import find_notices
from kestrel.llm.url_rules import RuleTrie, judge_urls, split_url
from tests.llm.rows import documents, prose, texts, words_of


def test_url_rules_match_a_plain_search(spark):
    rng = random.Random(2)
    hosts = ["com", "example.com", "www.example.com", "a.www.example.com", "badexample.com", "x.net", "net", "", "EXAMPLE.COM"]
    paths = ["", "/", "/en", "/en/", "/en/x", "/es/a?b=/fr/", "/fr/#top", "//en/"]
    urls = [f"http://{rng.choice(hosts)}{rng.choice(paths)}" for _ in range(200)] + [None, "", "no scheme", "a://b://c/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    for r in judge_urls(pages, queries.URL_RULES).collect():
        host, path = split_url(urls[r["page_id"]])
        fits = []
        for verdict, rule in queries.URL_RULES:
            rule_host, _, rest = rule.partition("/")
            if (host == rule_host or host.endswith("." + rule_host)) and path.startswith("/" + rest):
                fits.append((len(rule), rule, verdict))
        best = max(fits, default=(0, None, "allow"))
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == (host, path, best[1], best[2])
    assert judge_urls(pages.limit(0), queries.URL_RULES).count() == 0


def test_partial_segments_and_ties():
    trie = RuleTrie([("allow", "a.com/en"), ("block", "a.com/en"), ("allow", "a.com/english/")])
    assert trie.find("a.com", "/enough") == ("a.com/en", "block")
    assert trie.find("a.com", "/english/x") == ("a.com/english/", "allow")
    assert trie.find("b.com", "/en") is None


def test_licence_notices(spark):
    rows = [(1, "All Rights -- reserved. CC BY, cc by"), (2, "é all rigths reserved"), (3, None), (4, ""), (5, "allrights reserved by law"),
            (6, "the general public licence"), (7, "x " * 5000 + "General Public License")]
    found = {r["doc_id"]: r for r in find_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    places = lambda i: [(m["label"], m["edits"], m["first_word"]) for m in found[i]["matches"]]
    assert places(1) == [("reserved", 0, 0), ("cc-by", 0, 3), ("cc-by", 0, 5)]
    assert places(2) == [("reserved", 2, 1)]
    assert places(3) == places(4) == [] and found[3]["n_words"] == 0
    assert places(6) == [("gpl", 1, 1)]
    assert places(7) == [("gpl", 0, 5000)]
    match = found[2]["matches"][0]
    assert rows[1][1][match["begin"]:match["end"]] == "all rigths reserved"


def test_languages_of_new_texts(spark):
    rng = random.Random(9)
    network = fit_languages(documents(spark, 200))
    new = [(i, prose(rng, lang, 30), lang) for i, lang in enumerate(["en", "es"] * 50)] + [(900, None, "und"), (901, "12 !", "und"), (902, "", "und")]
    got = identify_languages(spark.createDataFrame(new, "doc_id long, text string, lang string"), network).collect()
    right = sum(r["lang_pred"] == new[k][2] for k, r in enumerate(sorted(got, key=lambda r: r["doc_id"])))
    assert right >= 101 and all(0 <= r["score"] <= 1 for r in got)


def test_texts_without_any_language_label(spark):
    docs = documents(spark).withColumn("lang", F.lit(None).cast("string"))
    found = identify_languages(docs, fit_languages(docs)).collect()
    assert len(found) == docs.count() and {(r["lang_pred"], r["score"]) for r in found} == {("und", 0.0)}
    kept = {r["doc_id"]: r["lang"] for r in corpus_pipeline.identified(spark, docs, "").collect()}
    assert kept == {i: "und" for i, t in texts(docs).items() if any(c.isalpha() for c in t or "")}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_held_out_quality_and_languages(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    labels = spark.read.parquet(f"{path}/labels.parquet").where("quality IS NOT NULL").select("doc_id", "quality")
    scored = queries.document_quality(spark, path)
    assert scored.where("score IS NULL OR NOT score BETWEEN 0 AND 1").isEmpty()
    found = queries.document_languages(spark, path).join(spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "lang"), "doc_id")
    if folder == "sf0.01":
        right = scored.where("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
        assert right >= 0.95
        assert found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] >= 0.95


def test_text_probabilities(spark):
    docs = documents(spark)
    held_out = F.col("doc_id") % 4 == 1
    tokens = {i: [*words_of(t), b""] for i, t in texts(docs).items()}
    counts = Counter(w for i, ws in tokens.items() if i % 4 != 1 for w in ws)
    n, v = sum(counts.values()), len(counts)
    got = {r["doc_id"]: r for r in score_texts(docs, held_out).collect()}
    assert got.keys() == tokens.keys()
    for i, ws in tokens.items():
        base = sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in ws)
        r = got[i]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(ws), sum(counts[w] > 0 for w in ws), n)
        assert math.isclose(r["base_score"], base, rel_tol=1e-9) and math.isfinite(r["score"]) and r["score"] < 0
    assert score_texts(docs.limit(0), held_out).count() == 0


def test_probability_depends_on_the_order_of_known_words(spark):
    rng = random.Random(6)
    # Made-up texts in which each word says which one follows.
    words = ["red", "green", "blue", "white", "black", "brown", "pink", "grey"]
    rows = []
    for i in range(400):
        start = rng.randrange(8)
        rows.append((i, " ".join(words[(start + k) % 8] for k in range(24))))
    rows += [(1000, " ".join(words * 3)), (1001, " ".join(words[::-1] * 3))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r for r in score_texts(docs, F.col("doc_id") >= 1000).collect()}
    known, reversed_ = got[1000], got[1001]
    assert math.isclose(known["base_score"], reversed_["base_score"], rel_tol=1e-9)
    assert known["score"] > reversed_["score"] + 10 and known["score"] > known["base_score"] + 10
    assert known["n_bytes"] == len(rows[-2][1]) + 2
    assert math.isclose(known["bits_per_byte"], -known["score"] * math.log2(10) / known["n_bytes"])


def test_bytes_are_predicted_across_words_and_from_the_text_itself(spark):
    rng = random.Random(8)
    # Made-up words whose endings tell the next word's first letter; each text says its own words twice.
    word = lambda start, end: start + "".join(rng.choices("klmnoprst", k=7)) + end
    rows = []
    for i in range(300):
        ends = [*rng.choices("xy", k=19), "y"]
        rows.append((i, " ".join([word("ab"[before == "x"], end) for before, end in zip(["y", *ends], ends)] * 2)))
    alike = [word("a", "y") for _ in range(20)]
    crossed = [w if i % 2 else "b" + w[1:] for i, w in enumerate(alike)]
    once = [word("a", "y") for _ in range(40)]
    rows += [(1000, " ".join(alike)), (1001, " ".join(crossed)), (1002, " ".join(once)), (1003, " ".join(once[:20] * 2))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r["bits_per_byte"] for r in score_texts(docs, F.col("doc_id") >= 1000).collect()}
    assert got[1000] < got[1001] - 0.1
    assert got[1003] < got[1002] - 0.1


def test_answers_of_a_decision_share_all_probability():
    words = [bytes([b]) for b in range(33, 256)] + [b""]
    counts = np.zeros((257, 256))
    counts[0] = np.arange(256)
    rng = np.random.default_rng(3)
    model = Model(byte_code(counts), rng.integers(-80, 80, (CONTEXTS, 2**16)).astype(np.int8),
                  rng.random((CONTEXTS, GATES)).astype(np.float32), refined(rng.integers(0, 99, (4, BUCKETS, 2))))
    # First bytes alone: the words' spaces behind them are certain.
    model.cost[1:] = 0
    cost = model.log10_probability(words, np.zeros(len(words), np.int64), np.arange(len(words)))
    rest = [bytes([b]) for b in range(33) if b != 32]
    cost_of_rest = model.log10_probability([words[0], *rest], np.zeros(len(rest), np.int64), np.arange(1, len(rest) + 1))
    assert math.isclose((10 ** cost).sum() + (10 ** cost_of_rest).sum(), 1, rel_tol=1e-6)


def test_word_counts_beyond_32_bits():
    batch = {"words": b"the of", "counts": np.array([3_000_000_000, 1], np.uint32).tobytes()}
    part = vocabulary_part(pa.Table.from_pylist([batch, batch])).to_pylist()[0]
    assert part["words"] == b"the of" and np.frombuffer(part["counts"], np.uint64).tolist() == [6_000_000_000, 2]


def test_beginnings_of_words_are_counted_exactly():
    rng = random.Random(4)
    words = list({bytes(rng.choices(b"ab\x01\xc3", k=rng.randint(0, 9))) for _ in range(3000)})
    counts = np.array([rng.randint(0, 5) for _ in words])
    bits = ["".join(f"{b:08b}" for b in w + b" ") for w in words]
    seen = Counter()
    for b, n in zip(bits, counts.tolist()):
        for k in range(24, len(b)):
            seen[b[:k + 1]] += n
    found = count_beginnings(words, counts)
    for i in rng.sample(range(len(words)), 300):
        zeros, ones = found.of(np.array([i]))
        wanted = [(seen[bits[i][:k] + "0"], seen[bits[i][:k] + "1"]) for k in range(24, len(bits[i]))]
        assert list(zip(zeros[24:], ones[24:])) == wanted
