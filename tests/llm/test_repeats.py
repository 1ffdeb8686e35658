"""Repeated substrings and repeated runs of lines, against brute force over small made-up texts."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np

from fleetspark.llm.jobs import substring_digests
from fleetspark.llm.line_dedup import drop_repeated_runs
from fleetspark.llm.substring_dedup import anchors, drop_repeated_substrings


def made_up_texts(seed: int) -> list[str | None]:
    """Texts that share passages of many lengths; passages are cut, changed and repeated in place."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7)))
    passages = [" ".join(word() for _ in range(rng.randint(5, 60))) for _ in range(8)]
    texts: list[str | None] = []
    for _ in range(40):
        parts = []
        for _ in range(rng.randint(1, 5)):
            p = rng.choice(passages) if rng.random() < 0.6 else " ".join(word() for _ in range(rng.randint(1, 50)))
            if rng.random() < 0.5:
                i = rng.randrange(len(p))
                p = rng.choice([p[:i] + "#" + p[i:], p[i:], p[:i]])
            parts.append(p)
        texts.append("".join(parts))
    return texts + [None, "", "a" * 300, "ab" * 90, texts[0], texts[0], "x" * 39, "y" * 40, texts[3][5:70], texts[3][5:45]]


def brute_force(texts: list[str | None], length: int) -> list[tuple[int, list[tuple[int, int]], bytes]]:
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d) + 2, bool)
        for i in range(len(d) - length + 1):
            if counts[d[i : i + length]] > 1:
                gone[i + 1 : i + length + 1] = True
        edges = np.flatnonzero(np.diff(gone)).tolist()
        kept = bytes(b for b, g in zip(d, gone[1:]) if not g)
        out.append((len(d), list(zip(edges[::2], edges[1::2])), kept))
    return out


def test_substrings_equal_brute_force(spark):
    for seed, length, gram in [(1, 40, 10), (2, 64, 20), (3, 33, 33), (4, 100, 25)]:
        texts = made_up_texts(seed)
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
        got = {r.id: (r.n_bytes, [(s.start, s.end) for s in r.spans], bytes(r.kept))
               for r in drop_repeated_substrings(docs, length, gram).collect()}
        assert [got[i] for i in range(len(texts))] == brute_force(texts, length)


def test_substrings_of_odd_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, row string, n_bytes int")
    assert drop_repeated_substrings(empty).count() == 0
    nulls = spark.createDataFrame([(None, None, "x"), (None, "z" * 500, "y")], "doc_id long, text string, lo string")
    assert sorted((r.n_bytes, len(r.kept)) for r in drop_repeated_substrings(nulls).collect()) == [(0, 0), (500, 0)]


def test_digests_of_passages_shared_by_documents(spark, tmp_path):
    """Made-up passages of over 50 words: one of 400 bytes goes from every document, one of 399 stays."""
    rng = random.Random(8)
    long, short = (" ".join("".join(rng.choices("abcde", k=6)) for _ in range(60))[:n] for n in (400, 399))
    assert min(len(long.split()), len(short.split())) > 50
    texts = [f"own {i}{p}{i} end" for i, p in enumerate([long, short, long, short, long + "|" + short, ""])]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in substring_digests(spark, str(tmp_path)).collect()}
    kept = [t.replace(long, "") for t in texts]
    removed = [400, 0, 400, 0, 400, 0]
    assert got == {i: (len(t), n, n // 400, hashlib.sha256(k.encode()).hexdigest())
                   for i, (t, n, k) in enumerate(zip(texts, removed, kept))}


def test_equal_windows_have_equal_anchors():
    rng = np.random.default_rng(5)
    shared = rng.integers(97, 100, 700, dtype=np.uint8).tobytes()
    places = []
    for before in (b"", b"qrs" * 50, b"a" * 333):
        at, lo, hi = anchors(before + shared + b"zz", 400, 100)
        anchor_of = np.repeat(at - len(before), hi - lo + 1)
        places.append(anchor_of[len(before) : len(before) + 301].tolist())
    assert places[0] == places[1] == places[2]


def lines_by_brute_force(texts: list[str | None], least: int) -> list[str | None]:
    """Without every run, at its full length, that an earlier place holds too."""
    seen: set[tuple[str, ...]] = set()
    out: list[str | None] = []
    for text in texts:
        if text is None:
            out.append(None)
            continue
        lines = text.split("\n")
        gone = [False] * len(lines)
        for i in range(len(lines)):
            size = 0
            for j in range(i, len(lines)):
                size += len(lines[j]) + 1
                if size >= least:
                    run = tuple(lines[i : j + 1])
                    if run in seen:
                        gone[i : j + 1] = [True] * len(run)
                    seen.add(run)
        out.append("\n".join(x for x, g in zip(lines, gone) if not g))
    return out


def test_line_runs_equal_brute_force(spark):
    rng = random.Random(3)
    pool = ["", "a", "bb", "short line", "a line of a middling length", "x" * 45, "y" * 30, "é" * 12, " "]
    runs = [[rng.choice(pool) for _ in range(rng.randint(1, 9))] for _ in range(12)]
    texts: list[str | None] = ["\n".join(x for _ in range(rng.randint(1, 4)) for x in rng.choice(runs)) for _ in range(60)]
    texts += [None, "", "\n" * 90, "a\n" * 50, texts[0]]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "row long, text string, runs string").coalesce(1)
    for least in (1, 40, 70):
        got = {r.row: r for r in drop_repeated_runs(docs, least).collect()}
        assert [got[i].text for i in range(len(texts))] == lines_by_brute_force(texts, least)
        assert {r.runs for r in got.values()} == {"kept"}
        assert got[60].n_lines_removed == 0


def test_short_lines_that_end_a_repeated_run_go_with_it(spark):
    copy = "x" * 300 + "\nclosing line\nbye"
    docs = spark.createDataFrame([(0, f"a\n{copy}\nb"), (1, f"c\n{copy}\nd"), (2, "closing line\nbye")], "id long, text string").coalesce(1)
    got = {r.id: (r.text, r.n_lines_removed) for r in drop_repeated_runs(docs).collect()}
    assert got == {0: (f"a\n{copy}\nb", 0), 1: ("c\nd", 3), 2: ("closing line\nbye", 0)}


def test_a_very_long_text_with_many_repeated_runs(spark):
    """Time grows with the text, not with lines times runs."""
    runs = [f"{i} " + "x" * 220 for i in range(20_000)]
    text = "\n".join(line for i, run in enumerate(runs) for line in (run, f"own {i}"))
    docs = spark.createDataFrame([(0, "\n".join(runs)), (1, text)], "doc_id long, text string").coalesce(1)
    got = {r.doc_id: r for r in drop_repeated_runs(docs).collect()}
    assert (got[0].n_lines_removed, got[1].n_lines_removed) == (0, 20_000)
    assert got[1].text == "\n".join(f"own {i}" for i in range(20_000))


def test_line_runs_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert drop_repeated_runs(docs).count() == 0
