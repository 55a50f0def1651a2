"""Exact copies, the Merkle manifest and whitening against plain versions of what they compute."""

import re
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from smogscope.llm.exact_dedup import equal_texts, normalised
from smogscope.llm.merkle_manifest import build_manifest, completed_nodes, fold, log_position, prove, record_digest
from smogscope.llm.whitening import Spectrum, fit_whitening, secular_roots
from tests.llm.rows import TEXTS, documents, prose

# --- exact copies --------------------------------------------------------------------


def expected_groups(rows):
    groups = {}
    for doc, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc)
    return groups


@pytest.mark.parametrize("width, growth", [(64, 8), (3, 50)])
def test_equal_texts_are_grouped_by_their_bytes(spark, width, growth):
    shared = prose(9, 400)
    texts = TEXTS + [shared, shared + ".", shared + ".", shared.replace("\n", " \t "), shared[:64], shared[:63], " ", "漢字 かな  漢字"]
    found = equal_texts(documents(spark, texts), normalised(F.col("text")), width, growth).collect()
    assert len(found) == len(texts)
    by_id = {r.doc_id: r for r in found}
    for text, members in expected_groups(enumerate(texts)).items():
        for i in members:
            r = by_id[i]
            assert (r.keep_id, r.group_size, r.kept) == (min(members), len(members), i == min(members))
            assert r.text_sha256 == sha256(text.encode()).hexdigest()


def test_one_row_of_each_text_stays_when_rows_repeat_ids(spark):
    rows = [(1, "a"), (1, "a"), (1, "b"), (None, "c"), (None, "c"), (None, "a"), (2, None), (3, "")]
    found = equal_texts(spark.createDataFrame(rows, "doc_id long, text string"), normalised(F.col("text"))).collect()
    assert sorted((r.keep_id or 0, r.group_size) for r in found if r.kept) == [(0, 2), (1, 1), (1, 3), (2, 2)]
    assert len(found) == len(rows)


def test_no_documents_have_no_copies(spark):
    assert equal_texts(documents(spark, []), normalised(F.col("text"))).collect() == []


# --- manifest ------------------------------------------------------------------------

def joined(*digests):
    return sha256("".join(digests).encode()).hexdigest()


def plain_root(level):
    while len(level) > 1:
        level = [joined(*level[i:i + 2]) for i in range(0, len(level), 2)]
    return level[0]


def test_every_node_stands_at_its_computed_place():
    for size in range(1, 40):
        leaves, levels = [joined(str(i)) for i in range(size)], (size - 1).bit_length()
        log, nodes = completed_nodes(leaves, levels), leaves
        for level in range(levels + 1):
            for i, digest in enumerate(nodes):
                assert log[log_position(level, i, size)] == digest
            nodes = [joined(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
        assert log[-1] == plain_root(leaves)


@pytest.mark.parametrize("height", [2, 12])  # blocks of 4 leaves need several tiers
def test_manifest_equals_a_plain_tree(spark, height):
    docs = documents(spark).withColumns({"path": F.lit("own"), "tree": F.lit("own")})
    leaves = docs.select("doc_id", "lang", "path", "tree", record_digest(F.col("doc_id"), F.col("text")).alias("leaf"))
    manifest = build_manifest(leaves, "leaf", "lang", "doc_id", height)
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    expected = {i: joined(field(i), field(t)) for i, t in enumerate(TEXTS)}
    groups = [[expected[i] for i in range(len(TEXTS)) if (i % 11 == 0) == none] for none in (True, False)]
    root = plain_root([plain_root(g) for g in groups])
    assert [r.root for r in manifest.root().collect()] == [root]
    proofs = prove(manifest).select("row.*", "leaf", "path", fold(F.col("leaf"), F.col("path")).alias("root"),
                                    fold(F.lit("0" * 64), F.col("path")).alias("forged")).collect()
    assert {r.doc_id: r.leaf for r in proofs} == expected
    assert all(r.root == root and r.forged != root for r in proofs)


def test_repeated_and_missing_keys_in_a_manifest(spark):
    a, b, c = map(joined, "abc")
    rows = spark.createDataFrame([(1, "x", a), (1, "x", a), (None, "x", b), (None, None, c)], "doc_id long, lang string, leaf string")
    manifest = build_manifest(rows, "leaf", "lang", "doc_id")
    assert manifest.root().first().root == joined(c, joined(joined(b, a), joined(a)))
    assert prove(manifest).count() == 4


def test_manifest_of_no_rows(spark):
    manifest = build_manifest(spark.createDataFrame([], "doc_id long, lang string, leaf string"), "leaf", "lang", "doc_id")
    assert manifest.root().collect() == [] and prove(manifest).collect() == []


# --- whitening -----------------------------------------------------------------------

def test_secular_roots_solve_the_equation():
    rng = np.random.default_rng(3)
    poles, weights = np.sort(rng.exponential(size=30)), rng.exponential(size=30) ** 4 + 1e-9
    near, away = secular_roots(poles, weights)
    roots = np.linalg.eigvalsh(np.diag(poles) + np.outer(np.sqrt(weights), np.sqrt(weights)))
    assert np.allclose(poles[near] + away, roots, rtol=1e-12)


@pytest.mark.parametrize("size", [1, 2, 9, 40])
def test_rank_one_updates_keep_the_decomposition(size):
    rng = np.random.default_rng(size)
    rows = rng.normal(size=(30, size)) * 100
    rows[3:9], rows[10], rows[11:14, : size // 2] = rows[2], 0, 0  # repeated, empty and partly empty vectors
    parts = [Spectrum(size), Spectrum(size)]
    for i, row in enumerate(rows):
        parts[i % 2].add(row)
    parts[0].merge(parts[1])
    values, vectors = parts[0].values, parts[0].vectors
    expected = rows.T @ rows
    assert np.abs(vectors * values @ vectors.T - expected).max() < 1e-11 * np.trace(expected)
    assert np.abs(vectors.T @ vectors - np.eye(size)).max() < 1e-12


def test_whitened_vectors_are_uncorrelated(spark):
    rng = np.random.default_rng(5)
    rows = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) * 50).astype(int) + 100_000
    rows[:, 5] = rows[:, 0]  # one direction has no variance
    vectors = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "id long, vector array<long>").repartition(20)
    fitted = fit_whitening(vectors, "vector")
    found = vectors.select("id", fitted.components(F.col("vector")).alias("x")).select("id", "x.*").orderBy("id").toPandas()
    white, apart = np.array(found.whitened.tolist()), rows * len(rows) - rows.sum(axis=0)
    assert white.shape == (300, 5) and fitted.error < 1e-10
    assert np.allclose(np.cov(white.T, bias=True), np.eye(5), atol=1e-10)
    assert found.deviation.tolist() == [sum(int(v) ** 2 for v in r) for r in apart]
    values = np.linalg.eigvalsh(np.cov(rows.T, bias=True))[::-1]
    assert np.allclose(fitted.explained(), (values / values.sum())[:5])


def test_whitening_of_few_or_equal_vectors(spark):
    vectors = spark.createDataFrame([([5, 7],)] * 3, "vector array<long>")
    fitted = fit_whitening(vectors, "vector")
    assert [tuple(r.x) for r in vectors.select(fitted.components(F.col("vector")).alias("x")).collect()] == [([], 0)] * 3
    assert fit_whitening(vectors.limit(0), "vector") is None
