"""Licence notices against a plain search; all texts are made up for the tests."""

import random
import re
import time

import regex

from kestrel.llm.license_notices import NOTICES, find_notices, notice, notices_in
from kestrel.llm.queries import license_notice_scan

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
COUNTED = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


def searched():
    return [(n, n.seeds, n.pattern) for n in (notice(*pair) for pair in NOTICES)]


def misspelt(rng: random.Random, phrase: str) -> str:
    at = rng.randrange(1, len(phrase) - 1)
    return phrase[:at] + rng.choice(["", "x", "é", "日"]) + phrase[at + rng.randint(0, 1):]


def test_every_misspelt_notice_is_found():
    rng, search = random.Random(8), searched()
    for text, _ in NOTICES:
        wanted = notice(text, "")
        for _ in range(40 if wanted.edits else 0):
            changed = misspelt(rng, text)
            line = f"{'日本語' * rng.randint(0, 9)} one {changed} two"
            # The plain way: every run of whole words may match with the allowed edits.
            spans = [m.span() for m in WORD.finditer(line)]
            pattern = regex.compile(f"(?:{regex.escape(text)}){{e<={wanted.edits}}}")
            plain = any(pattern.fullmatch(" ".join(line[a:b] for a, b in spans[i:j + 1]))
                        for i in range(len(spans)) for j in range(i, len(spans)))
            found = any(m["notice"] == text for m in notices_in(line.encode(), search)[1])
            assert found == plain, line


def test_time_grows_with_the_length_of_one_unbroken_word():
    search, seconds = searched(), []
    for repeats in (400, 3200):
        text = ("generalpubliclicense" * repeats).encode()
        start = time.process_time()
        assert notices_in(text, search) == (1, [])
        seconds.append(time.process_time() - start)
    assert seconds[1] < 30 * max(seconds[0], 0.002)  # 8 times the text; its square would be 64


def test_columns_of_the_scan_against_a_plain_search(spark, tmp_path):
    rng = random.Random(5)
    parts = ["CC BY", "cc-by", "General Public\nLicense", "all rights reserved", "All rights", "reserved", "by", "ünder", "7", "İ", "cc_by!"]
    texts = [None, "", "!?", *(" ".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(80)), "word " * 50_000 + "cc by"]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    spark.createDataFrame([*rows, rows[5]], "doc_id long, text string, matches string").write.parquet(f"{tmp_path}/documents.parquet")
    got = license_notice_scan(spark, str(tmp_path)).collect()
    assert len(got) == len(rows) + 1  # a repeated row is answered twice
    for r in got:
        lowered = re.sub("[A-Z]", lambda m: m.group().lower(), texts[r["doc_id"]] or "")
        words = WORD.findall(lowered)
        places = [(i, label) for phrase, label in COUNTED.items() for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split()]
        starts, labels = [i for i, _ in places], {label for _, label in places}
        assert (r["n_words"], r["n_base"]) == (len(words), len(places))
        assert (r["first_word"], r["last_word"]) == ((min(starts), max(starts)) if starts else (None, None))
        assert r["base_labels"] == ",".join(sorted(labels)) and labels <= set(r["labels"].split(","))
        assert 0 <= r["score"] <= 1


def test_empty_table(spark):
    assert find_notices(spark.createDataFrame([], "doc_id long, text string")).count() == 0
