"""Exact copies, near copies and near embeddings against comparisons of all pairs."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.llm.components import components
from kestrel.llm.embedding_join import Cells, near_vectors
from kestrel.llm.exact_dedup import exact_copies
from kestrel.llm.shingle_join import similar_documents
from tests.llm.rows import documents, linked_groups, texts, words_of


def check_exact(docs, **options):
    plain = {i: re.sub("[\x20\x09-\x0d]+", " ", t or "") for i, t in texts(docs).items()}
    got = {r["doc_id"]: r for r in exact_copies(docs, **options).collect()}
    assert got.keys() == plain.keys()
    for i, text in plain.items():
        same = [j for j, t in plain.items() if t == text]
        assert (got[i]["keep_id"], got[i]["group_size"], got[i]["kept"]) == (min(same), len(same), i == min(same))
    return got, plain


def test_exact_copies(spark):
    got, plain = check_exact(documents(spark))
    assert all(got[i]["digest"] == hashlib.sha256(t.encode()).hexdigest() for i, t in plain.items())


def test_equal_digests_do_not_merge_different_texts(spark):
    check_exact(documents(spark), digest=lambda text: (F.length(text) % 3).cast("string"))


def test_exact_copies_of_an_empty_table(spark):
    assert exact_copies(documents(spark).limit(0)).count() == 0


def test_similar_documents(spark):
    docs = documents(spark)
    sets = {}
    for i, t in texts(docs).items():
        w = words_of(t)
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    alike = lambda a, b: a != b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    groups = linked_groups(list(sets), alike)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_documents(docs).collect()}
    assert got == {i: (len(s), groups[i]) for i, s in sets.items()}
    assert similar_documents(docs.limit(0)).count() == 0


def test_near_vectors(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(40, 8))
    near = base[0] + rng.normal(size=(30, 8)) * 0.15
    vectors = [[float(x) for x in v] for v in [*base, *near, base[1], base[1] * 2]]
    odd = [None, [0.0] * 8, [None] + [1.0] * 7, [float("nan")] + [1.0] * 7, [float("inf")] * 8]
    rows = spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors + odd)], "vec_id long, embedding array<double>, id string")
    x = np.array(vectors)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = x @ x.T >= 0.95
    np.fill_diagonal(linked, False)
    groups = linked_groups(list(range(len(x))), lambda a, b: linked[a, b])
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_vectors(rows).collect()}
    expected = {i: (int(linked[i].sum()), groups[i]) for i in range(len(x))}
    assert got == expected | {i: (0, i) for i in range(len(x), len(x) + len(odd))}
    assert near_vectors(rows.limit(0)).count() == 0


def test_links_between_dense_groups_of_neighbouring_pivots(spark):
    degrees = [-8, -6, -4, 0, 4, 7, 12]  # pivots are 0 and 12; 7 lives with 12 but is as near to 0 as the others
    vectors = [[float(np.cos(np.radians(d))), float(np.sin(np.radians(d)))] for d in degrees]
    rows = spark.createDataFrame(list(zip(degrees, vectors)), "vec_id long, embedding array<double>")
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_vectors(rows).collect()}
    assert got == {d: (sum(0 < abs(d - e) <= 18 for e in degrees), -8) for d in degrees}


def test_tasks_of_narrow_shells_have_numbers_of_their_own():
    for cosine in (0.95, 0.999, 1 - 1e-9, 1.0):
        angles = np.linspace(0, np.pi, 5000)
        cells = Cells(np.array([[1.0, 0.0], [-1.0, 0.0]]), float(np.arccos(cosine)), 8, {})
        places = {(cell, shell) for _, cell, shell, _ in cells.places(np.stack([np.cos(angles), np.sin(angles)], axis=1))}
        tasks = [(cell, shell, other) for cell, shell in places for other in (shell - 1, shell, shell + 1) if other >= 0]
        assert len({cells.unit(cell, shell, 0, other, 0) for cell, shell, other in tasks}) == len(tasks)
        assert max(cells.unit(15, shell, 2**20 - 1, shell + 1, 2**20 - 1) for _, shell in places) < 2**63


def test_components_of_a_long_chain(spark):
    links = spark.range(200).selectExpr("id AS a", "id + 1 AS b").unionByName(spark.createDataFrame([(900, 800), (7, 7)], "a long, b long"))
    got = {r["id"]: r["component"] for r in components(links).collect()}
    assert got == {i: 0 for i in range(201)} | {900: 800, 800: 800}


def test_a_vector_of_another_length_is_named(spark):
    rows = [(1, [1.0, 0.0, 0.0]), (2, [0.0, 1.0, 0.0]), (3, [1.0]), (4, [0.0]), (5, None)]  # 4 and 5 are left out anyway
    with pytest.raises(ValueError, match="vec_id 3 has 1 numbers"):
        near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
