"""Ids and decoded texts against the sentencepiece library on whole texts."""

from __future__ import annotations

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from fleetspark.llm import marked_words as mw

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def made_up_texts() -> list[str | None]:
    rng = random.Random(4)
    parts = ["the", "house", " ", "  ", " " * 17, "▁", "\n", "\t", "naïve", "中文字", "🙂", "</s>", "<s>", "<0x0A>", "\x00", "é", "x" * 40, " ", ".", "Straße"]
    texts = [" ".join(rng.choice(parts) for _ in range(rng.randint(1, 60))) for _ in range(50)]
    texts += ["".join(rng.choice(parts) for _ in range(rng.randint(1, 60))) for _ in range(50)]
    return texts + [None, "", " ", "   ", "▁", "a", " a", "a ", "▁ a▁ b", texts[0], "long words " * 40_000, "y" * 200_000]


@pytest.mark.parametrize("block, chunk", [(1 << 18, 1 << 20), (30, 5)])
def test_ids_and_texts_equal_the_library(spark, monkeypatch, block, chunk):
    monkeypatch.setattr(mw, "BLOCK", block)
    monkeypatch.setattr(mw, "CHUNK", chunk)
    monkeypatch.setattr(mw, "MOST", block)
    texts = made_up_texts()
    if chunk < 100:  # every cut is searched for anew
        texts = texts[:-2]
    library = SentencePieceProcessor(model_file=mw.default_model())
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)], "doc_id long, text string, word string, ids int").repartition(3)
    got = {r.id: (r.ids, r.text) for r in mw.decode(mw.encode(docs)).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        assert got[i] == (ids, library.decode(ids)), repr(text)[:80]
    assert len(got) == len(texts)
    assert {r.id: (r.ids, r.text) for r in mw.encode(docs, check=True).collect()} == got


def test_no_rows_and_null_ids(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert mw.decode(mw.encode(docs)).count() == 0
    docs = spark.createDataFrame([(None, None), (None, ""), (None, "a b")], "doc_id string, text string")
    assert sorted(len(r.ids) for r in mw.encode(docs).collect()) == [2, 2, 4]


def test_words_keep_their_spaces():
    assert [w for part in mw.marked_words("a  b ") for w in part] == ["a", " b", ""]
    assert list(mw.marked_words("")) == []
