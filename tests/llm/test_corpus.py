"""Packing, mixing and the whole pipeline."""

import os
import re

import numpy as np
import pyspark
from pyspark.sql import functions as F

import corpus_pipeline
from kestrel.llm.mixing import mix_sources
from kestrel.llm.packing import document_pieces, forget_words, packed_sequences, token_line, word_ids
from tests.llm.rows import documents, texts

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_ids(text):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(TOKENIZER).encode(text or "", add_special_tokens=False).ids + [2]


def test_pieces_and_sequences_give_back_every_token(spark):
    odd = spark.createDataFrame([(600, "It's DON'T <|endoftext|>x İSTANBUL\u00a0ΣΑΣ éa 日本語 a1-b2 ''' \x1c b")], "doc_id long, text string")
    docs = documents(spark).select("doc_id", "text").unionByName(odd).repartition(3, "doc_id")
    line = token_line(docs, TOKENIZER)
    wanted = {i: token_ids(t) for i, t in texts(docs).items()}
    found, sequences = {}, {}
    for r in document_pieces(line, length=100).collect():
        ids = np.frombuffer(r["tokens"], "<u4").tolist()
        assert len(ids) == r["length"] and r["doc_tokens"] == len(wanted[r["doc_id"]])
        found.setdefault(r["doc_id"], []).append((r["start"], ids))
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], ids))
    assert {i: [x for _, p in sorted(parts) for x in p] for i, parts in found.items()} == wanted
    laid = {}
    for s, parts in sequences.items():
        laid[s] = []
        for offset, ids in sorted(parts):
            assert offset == len(laid[s])
            laid[s] += ids
    assert {r["sequence_id"]: r["tokens"] for r in packed_sequences(line, length=100).collect()} == laid
    assert sorted(map(len, laid.values()))[1:] == [100] * (len(laid) - 1)


def test_remembered_words_are_freed():
    with open(TOKENIZER, encoding="utf-8") as f:
        vocabulary = f.read()
    ids = word_ids(vocabulary)
    assert word_ids(vocabulary) is ids
    forget_words()
    assert ids not in vars(pyspark).get("_kestrel_word_ids", {}).values()
    forget_words()


def test_empty_table_packs_to_nothing(spark):
    assert document_pieces(token_line(documents(spark).limit(0), TOKENIZER)).count() == 0


def test_mix_meets_its_targets(spark):
    docs = documents(spark)
    mix, readings = mix_sources(docs)
    rows = mix.join(docs.select("doc_id", "source"), "doc_id").collect()
    sizes = {i: len(re.findall("[^\x20\x09-\x0d]+", t or "")) for i, t in texts(docs).items()}
    assert {r["doc_id"]: r["size"] for r in rows} == sizes
    names = sorted({r["source"] for r in rows} - {None}) + [None]
    total = {s: sum(r["size"] for r in rows if r["source"] == s) for s in names}
    left, open_, target = float(sum(total.values())), dict(zip(names, [1, 2, 3, 1, 2])), {}
    while open_:  # stop the sources that would be read more than three times
        level = left / sum(open_.values())
        full = [s for s, w in open_.items() if level * w > 3 * total[s]]
        target |= {s: 3.0 * total[s] if full else level * open_[s] for s in full or open_}
        left -= sum(target[s] for s in full)
        open_ = {s: w for s, w in open_.items() if full and s not in full}
    for s in names:
        mine = [r for r in rows if r["source"] == s]
        assert all(abs(r["target"] - target[s]) < 1e-6 and r["source_size"] == total[s] for r in mine)
        assert abs(sum(r["taken"] for r in mine) - target[s]) <= 0.03 * target[s] + 3
    assert all(0 <= r["taken"] <= 3 * r["size"] for r in rows)
    again = mix_sources(docs.repartition(5))[0]
    assert {r["doc_id"]: r["taken"] for r in again.collect()} == {r["doc_id"]: r["taken"] for r in rows}
    assert readings.groupBy("doc_id").count().where("count > 3").isEmpty()
    assert mix_sources(docs.limit(0))[0].count() == 0


def test_pipeline_packs_what_its_stages_keep(spark, sf0001):
    packed = corpus_pipeline.run(spark, sf0001)
    sizes = [r[0] for r in packed.select(F.size("tokens")).collect()]
    assert len(sizes) > 10 and sorted(sizes)[1:] == [4096] * (len(sizes) - 1)
