"""Near-duplicate search over fingerprints and vectors, against comparisons of all pairs."""

from __future__ import annotations

import re

import numpy as np
import xxhash

from fleetspark.llm import embedding_dedup
from fleetspark.llm.components import connected_components
from fleetspark.llm.embedding_dedup import near_duplicate_vectors
from fleetspark.llm.simhash import linked_fingerprints, near_duplicates, roots, shard_masks, simhash
from fleetspark.llm.work import Workspace


def smallest_reachable(n: int, links: list[tuple[int, int]]) -> list[int]:
    top = list(range(n))
    while any(top[a] != top[b] for a, b in links):
        for a, b in links:
            top[a] = top[b] = min(top[a], top[b])
    return top


def plain_simhash(text: str | None, shingle: int) -> int:
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    parts = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    h = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def test_simhash_equals_its_definition():
    for text in ["", None, " \t ", "One", "one two", "A b c", "a b c d É É\x0bx a b c d", "w " * 50, "a b c d e"]:
        assert simhash(text.encode() if text else None) == plain_simhash(text, 3)


def test_fingerprints_within_the_radius_share_a_shard():
    rng = np.random.default_rng(1)
    for radius in (0, 2, 3):
        masks = [m % (1 << 64) for m in shard_masks(radius)]
        for _ in range(200):
            flipped = sum(1 << int(b) for b in rng.choice(64, radius, replace=False))
            assert any(not flipped & m for m in masks)
            assert max(64 - m.bit_count() for m in masks) <= 64 * radius / (radius + 4) + 1


def test_fingerprint_groups_equal_all_pairs(spark):
    rng = np.random.default_rng(2)
    centres = rng.integers(0, 1 << 63, 30, dtype=np.uint64) * np.uint64(2)
    values = {int(c) ^ int(sum(1 << int(b) for b in rng.choice(64, k, replace=False))) for c in centres for k in (0, 1, 1, 2, 3, 4)}
    values = sorted(values)
    links = [(i, j) for i, a in enumerate(values) for j, b in enumerate(values[:i]) if (a ^ b).bit_count() <= 2]
    top = smallest_reachable(len(values), links)
    array = np.array(values, np.uint64)
    found = roots(array, 2)
    assert len({*zip(top, found.tolist())}) == len(set(top)) == len(set(found.tolist()))
    signed = array.view(np.int64).tolist()
    edges = linked_fingerprints(spark.createDataFrame([(v,) for v in signed], "fp long"), 2)
    groups = {r.node: r.component for r in connected_components(Workspace(spark, "test"), edges).collect()}
    assert len({(t, groups.get(v, v)) for t, v in zip(top, signed)}) == len(set(top))


def test_document_groups_with_odd_rows(spark):
    long = "x y z " * 30_000
    rows = [(5, "A b c d"), (3, "a B c d"), (None, "a b c d"), (7, None), (6, ""), (6, " "), (9, "other words here"), (2, long), (1, long)]
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in rows], "doc_id long, text string, component int, fp string")
    got = sorted((r.id or 0, r.component) for r in near_duplicates(docs).collect())
    assert got == [(0, 3), (1, 1), (2, 1), (3, 3), (5, 3), (6, 6), (6, 6), (7, 6), (9, 9)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_long_chains_are_one_component(spark):
    edges = spark.range(1, 60).selectExpr("id as a", "id - 1 as b").union(spark.createDataFrame([(100, 99), (7, 7), (None, 3)], "a long, b long"))
    got = {r.node: r.component for r in connected_components(Workspace(spark, "test"), edges).collect()}
    assert got == {**dict.fromkeys(range(60), 0), 99: 99, 100: 99}


def test_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(4)
    for width, least in ((64, 0.98), (10, 0.9), (80, 0.95)):
        centres = rng.normal(size=(12, width))
        spread = np.sqrt(2 * (1 - least) / width) * np.linalg.norm(centres, axis=1).mean()
        x = np.concatenate([c + rng.normal(size=(25, width)) * spread * rng.uniform(0.1, 0.9) for c in centres]).astype(np.float32)
        x[5], x[6] = x[4], x[4] * 2
        labels = rng.integers(0, 2, len(x)).tolist()
        rows = [(i, v.tolist(), l) for i, (v, l) in enumerate(zip(x, labels))]
        odd = [None, [0.0] * width, [None, 1.0], [float("nan"), 1.0], [float("inf")] * width, []]
        rows += [(len(x) + i, v, 0) for i, v in enumerate(odd)] + [(len(x) + 6, rows[0][1], None), (len(x) + 7, [1.0, 2.0], 0)]
        table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(3)
        got = {r.id: (r.n_links, r.component) for r in near_duplicate_vectors(table, least).collect()}
        y = x.astype(np.float64)
        cosine = y @ y.T / np.outer(np.linalg.norm(y, axis=1), np.linalg.norm(y, axis=1))
        links = [(i, j) for i in range(len(x)) for j in range(i) if labels[i] == labels[j] and cosine[i, j] >= least]
        assert len(links) > 300
        counts = np.bincount(np.array(links).ravel(), minlength=len(rows)).tolist()
        top = smallest_reachable(len(rows), links)
        assert got == {i: (counts[i], top[i]) for i in range(len(rows))}
    assert near_duplicate_vectors(table.limit(0)).count() == 0


def test_vectors_in_several_parts_give_the_same_links(spark, monkeypatch):
    rng = np.random.default_rng(5)
    x = np.repeat(rng.normal(size=(40, 64)), 12, axis=0) + rng.normal(size=(480, 64)) * 0.1
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)], "vec_id long, embedding array<double>, label int")
    whole = sorted(near_duplicate_vectors(table).collect())
    monkeypatch.setattr(embedding_dedup, "PART", 150)
    assert sorted(near_duplicate_vectors(table).collect()) == whole
    assert sum(r.n_links for r in whole) > 1000


def test_vector_search_writes_no_more_than_a_few_times_its_input(spark, tmp_path, monkeypatch):
    x = np.random.default_rng(6).normal(size=(3000, 64)).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)], "vec_id long, embedding array<float>, label int")
    monkeypatch.setattr(embedding_dedup, "Workspace", lambda session, job: _workspace_in(session, job, tmp_path))
    assert near_duplicate_vectors(table).where("n_links > 0").count() == 0
    assert sum(f.stat().st_size for f in tmp_path.rglob("*.parquet")) < 2 * x.nbytes


def _workspace_in(session, job, folder):
    ws = Workspace(session, job)
    ws.root = str(folder)
    return ws
