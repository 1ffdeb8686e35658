"""Phrase counts and collocations against plain counting over small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from fleetspark.llm import collocations as co
from fleetspark.llm.phrase_index import PhraseIndex, numbering


def made_up_rows(seed: int) -> list[tuple[str | None, str | None]]:
    rng = random.Random(seed)
    words = ["new", "York", "city", "de", "la", "été", "a", "B", "\x00", "x\x1cy", "ÀB"]
    runs = [[rng.choice(words) for _ in range(rng.randint(2, 5))] for _ in range(6)]
    def text() -> str:
        parts = [rng.choice(runs) if rng.random() < 0.6 else [rng.choice(words)] for _ in range(rng.randint(0, 40))]
        return "".join(w + rng.choice([" "] * 9 + ["\t ", ", ", ".", "\n", " ; ;", "\r\n"]) for p in parts for w in p)
    return [(rng.choice(["en", "de", None, "und"]), text()) for _ in range(60)] + [("en", None), ("en", ""), (None, " .,. "), ("fr", "one"), ("en", "a B " * 300)]


def plain_counts(rows: list[tuple[str | None, str | None]], longest: int) -> dict[str, Counter]:
    found: dict[str, Counter] = defaultdict(Counter)
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            for n in range(1, longest + 1):
                found[lang or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    return found


def plain_collocations(rows, longest: int, least: int) -> set[tuple]:
    out = set()
    for lang, f in plain_counts(rows, longest).items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        known = {p: c for p, c in f.items() if len(p) > 1 and c >= least}
        for p, a in known.items():
            if any(100 * c >= 50 * a and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1)) for q, c in known.items() if len(q) > len(p)):
                continue
            score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            out.add((lang, " ".join(p), a, f[p[:k]], f[p[k:]], n, score))
    return out


@pytest.mark.parametrize("longest", [1, 2, 3, 4, 5])
def test_index_lists_every_phrase_once(longest):
    text = np.random.default_rng(longest).integers(0, 5, 400).astype(np.int32)
    got = {tuple(w): n for phrases in PhraseIndex(text, longest).all() for w, n in zip(phrases.words.tolist(), phrases.counts.tolist())}
    want = Counter(tuple(text[i : i + n].tolist()) for n in range(1, longest + 1) for i in range(len(text) - n + 1) if text[i : i + n].all())
    assert got == want


@pytest.mark.parametrize("shard", [1 << 20, 50])
def test_texts_longer_than_an_index_are_counted_whole(monkeypatch, shard):
    monkeypatch.setattr(co, "SHARD", shard)
    monkeypatch.setattr(co, "CHUNK", 7)
    numbers = numbering()
    for _, text in made_up_rows(1):
        ids, got = co.word_numbers((text or "").encode(), numbers), Counter()
        for sign, part in co.indexed_parts(ids, 3):
            for phrases in PhraseIndex(part, 3).all():
                for words, n in zip(phrases.words.tolist(), phrases.counts.tolist()):
                    got[tuple(words)] += sign * n
        names = {i: w.decode() for w, i in numbers.items() if i}
        want = plain_counts([("en", text)], 3)["en"]
        assert {tuple(names[i] for i in p): n for p, n in got.items() if n} == want


def test_collocations_equal_plain_counting(spark):
    for seed, longest, least in ((1, 3, 10), (2, 4, 5), (3, 2, 3)):
        rows = made_up_rows(seed)
        docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, a int, phrase string").repartition(3)
        got = [tuple(r) for r in co.collocations(docs, longest, least).collect()]
        want = plain_collocations(rows, longest, least)
        assert len(got) == len(set(got)) > 5
        assert {(r[0], *r[1:]) for r in got} == want


def test_scores_are_exact_beyond_64_bits(spark):
    a, l, r = 9_999_999_999_971, 9_999_999_999_973, 9_999_999_999_999
    row = spark.createDataFrame([(a, l, r)], "a long, l long, r long").select(co.firmness("a", "l", "r").alias("score")).first()
    assert row.score == 1_000_000 * a * a // (l * r)


def test_no_rows(spark):
    assert co.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
