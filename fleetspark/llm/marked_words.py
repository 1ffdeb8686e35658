"""Encoding and decoding with SentencePiece vocabularies, each different word segmented once."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from fleetspark.llm.phrase_index import numbering
from fleetspark.tables import ship_package

#: What the library writes in place of a space.
MARK = "▁"
#: Words whose ids are put in place together.
BLOCK = 1 << 18
#: Different words after which a task begins a new table.
MOST = 1 << 18
#: Characters that are split into words at once.
CHUNK = 1 << 20


@lru_cache(maxsize=2)
def processor(model: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model)


def default_model() -> str:
    """``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def read_model(path: str | None) -> bytes:
    """A model file, if its words can be segmented apart from each other.

    That holds if no piece has a mark after another character, and if texts are
    normalised by nothing but a mark for each space and one in front.
    """
    with open(path or default_model(), "rb") as f:
        model = f.read()
    pieces = processor(model)
    crossing = [p for p in map(pieces.id_to_piece, range(pieces.vocab_size())) if MARK in p.lstrip(MARK)]
    sample = " \t A  ﬁ½Å\n "
    if crossing or pieces.normalize(sample) != (" " + sample).replace(" ", MARK):
        raise ValueError("the model does not segment marked words apart from each other")
    return model


def marked_words(text: str) -> Iterator[list[str]]:
    """The words of ``text`` in lists of bounded size, each word with the spaces before it but one.

    A literal mark reads as a space, as in the library.
    """
    text, at = text.replace(MARK, " "), 0
    if text:
        text = " " + text
    while at < len(text):
        # A cut lies between a word and the space after it.
        cut = re.compile("(?<=[^ ]) ").search(text, at + CHUNK)
        end = cut.start() if cut else len(text)
        yield re.findall(" ( *[^ ]*)", text[at:end])
        at = end


class WordTable:
    """Ids of every different word so far, each segmented once."""

    def __init__(self, pieces: SentencePieceProcessor):
        self.pieces, self.numbers = pieces, numbering()
        self.starts, self.ids = np.zeros(1, np.int64), np.zeros(0, np.int32)

    def number(self, text: str) -> np.ndarray:
        """The words of ``text`` by number, in order."""
        parts = [np.fromiter(map(self.numbers.__getitem__, words), np.int32, len(words)) for words in marked_words(text)]
        return np.concatenate(parts) if parts else np.zeros(0, np.int32)

    def segment(self) -> None:
        """Segment the words that are new since the last call."""
        words = list(islice(self.numbers, len(self.starts) - 1, None))
        # The library puts a mark before every text but the empty one.
        ids = [i if w else [self.pieces.piece_to_id(MARK)] for w, i in zip(words, self.pieces.encode(words, num_threads=1))]
        self.starts = np.append(self.starts, self.starts[-1] + np.cumsum([len(i) for i in ids], dtype=np.int64))
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(ids), np.int32))

    def join(self, texts: list[np.ndarray]) -> pa.ListArray:
        """Ids of whole texts, put in place of their numbered words, with the first and the last id."""
        self.segment()
        words = np.concatenate(texts)
        sizes = np.diff(self.starts)[words]
        done = np.append(0, np.cumsum(sizes))
        ends = np.cumsum([len(t) for t in texts])
        until = np.append(0, done[ends] + 2 * np.arange(1, len(texts) + 1))
        out = np.full(until[-1], self.pieces.eos_id(), np.int32)
        out[until[:-1]] = self.pieces.bos_id()
        place = np.arange(done[-1])
        inner = place + 2 * np.repeat(np.arange(len(texts)), np.diff(done[np.append(0, ends)])) + 1
        out[inner] = self.ids[np.repeat(self.starts[words] - done[:-1], sizes) + place]
        return pa.ListArray.from_arrays(until.astype(np.int32), pa.array(out))


def decoded(pieces: SentencePieceProcessor, ids: pa.ListArray) -> pa.StringArray:
    """The text that the library reads from each list of ids; a null list reads as an empty one."""
    return pa.array([pieces.decode(i.as_py() or []) for i in ids], pa.string())


def encode(docs: DataFrame, model: str | None = None, check: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text as the library gives them, with the ids that begin and end a text.

    Texts are cut at spaces.  A task keeps a table of the different words it has met,
    segments each of them once and joins the ids back by position.  A full table is
    replaced by a new one, so memory stays bounded.  ``model`` is the path of a model file
    whose pieces do not cross spaces (others are refused).

    Returns ``id`` and ``ids``, with ``check`` also ``text``, decoded from the ids.  Null and empty texts have the first and last id only.
    Repeated rows are encoded as often as they occur; other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    spec = spark.sparkContext.broadcast(read_model(model))  # one file of fixed size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = processor(spec.value)
        table = WordTable(pieces)
        for batch in batches:
            texts, held, first = [], 0, 0
            for i, text in enumerate(batch.column(1), 1):
                texts.append(table.number(text.as_py() or ""))
                held += len(texts[-1])
                if held >= BLOCK or i == batch.num_rows:
                    ids = table.join(texts)
                    text = [decoded(pieces, ids)] if check else []
                    yield pa.RecordBatch.from_arrays([batch.column(0)[first:i], ids, *text], ["id", "ids", "text"][: 2 + check])
                    texts, held, first = [], 0, i
                    if len(table.numbers) > MOST:
                        table = WordTable(pieces)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, ids array<int>" + ", text string" * check)


def decode(tokens: DataFrame, model: str | None = None) -> DataFrame:
    """``id``, ``ids`` and the ``text`` that the library reads from the ids; null ids read as none."""
    spark = tokens.sparkSession
    ship_package(spark)
    spec = spark.sparkContext.broadcast(read_model(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = processor(spec.value)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, decoded(pieces, batch.column(1))], ["id", "ids", "text"])

    rows = tokens.select("id", "ids")
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, ids array<int>, text string")
