"""Repeated lines against a plain search through all documents."""

from collections import defaultdict

from kestrel.llm.line_dedup import keep_bitmaps, without_dropped_lines
from tests.llm.rows import documents

SPACE = "\t\n\x0b\x0c\r "


def key_of(line: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))


def expected(rows, least_documents, least_length, keep_first):
    found = defaultdict(set)
    first = {}
    for i, text in sorted({(r["doc_id"], r["text"] or "") for r in rows}, key=lambda d: (d[0] is not None, d)):
        for place, line in enumerate(text.split("\n")):
            found[key_of(line)].add((i, text))
            first.setdefault(key_of(line), (i, text, place))
    out = []
    for r in rows:
        i, text = r["doc_id"], r["text"] or ""
        lines = text.split("\n")
        goes = lambda p, k: (len(k) >= least_length and len(found[k]) >= least_documents
                             and not (keep_first and first[k] == (i, text, p)))
        kept = [line for p, line in enumerate(lines) if not goes(p, key_of(line))]
        out.append((str(i), len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out)


def test_lines_that_many_documents_share(spark):
    # Invented lines: a footer in several spellings, blank lines, and a text of several hundred lines.
    footer = ["All rights reserved.", "  all RIGHTS reserved.\r", "\tAll rights reserved.\x0b"]
    rows = [(i, f"Own line {i}\n{footer[i % 3]}\n\nÉtude\nown tail {i}") for i in range(12)]
    rows += [(20, "\n".join(f"row {i}" if i % 70 else footer[0] for i in range(400))), (21, None), (22, ""), (23, "étude"),
             (3, rows[3][1]), (3, "another text\nAll rights reserved."), (None, footer[0]), (24, footer[0]), (25, "\n\n")]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, place int, hash string").repartition(3)
    for options in ({"least_documents": 10}, {"least_documents": 3, "least_length": 6}, {"least_documents": 2, "least_length": 0}):
        got = without_dropped_lines(docs, keep_bitmaps(docs, **options)).collect()
        assert sorted((str(r[0]), *r[1:]) for r in got) == expected(docs.collect(), **{"least_length": 1, "keep_first": False} | options)


def test_first_occurrence_may_stay(spark):
    rows = [(i, f"start\nline {i % 4}\nline {i % 4}\nend") for i in range(9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r[0]: r[3] for r in without_dropped_lines(docs, keep_bitmaps(docs, least_documents=2, keep_first=True)).collect()}
    assert got[0] == "start\nline 0\nend" and got[1] == "line 1" and got[5] == ""


def test_bitmaps_hold_only_words_with_dropped_lines(spark):
    rows = [(i, "\n".join(f"{i} {p}" if p != 130 else "shared" for p in range(200))) for i in range(3)]
    bitmaps = keep_bitmaps(spark.createDataFrame(rows, "doc_id long, text string"), least_documents=3).collect()
    assert [[tuple(w) for w in b["keep"]] for b in bitmaps] == [[(2, ~(1 << 2))]] * 3


def test_no_documents(spark):
    docs = documents(spark).limit(0)
    assert without_dropped_lines(docs, keep_bitmaps(docs)).count() == 0
