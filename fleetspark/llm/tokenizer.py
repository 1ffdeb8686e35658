"""Token ids of a byte-level BPE vocabulary."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How the vocabulary's texts are cut before pairs are merged.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_vocabulary() -> str:
    """``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    letters from U+0100 on, in order.
    """
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Encoder:
    """The encoder of a tokenizer file given as JSON text.

    The merges of such a vocabulary are in the order of their ids, so ids serve as
    merge ranks.  Special tokens keep their ids.
    """

    def __init__(self, vocabulary: str):
        spec, letters = json.loads(vocabulary), byte_letters()
        special = {t["content"]: t["id"] for t in spec["added_tokens"] if t["special"]}
        ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self._vocabulary = vocabulary
        self._fast = tiktoken.Encoding("byte-bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def ids(self, text: str) -> np.ndarray:
        """Token ids of a whole text."""
        try:
            return self._fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # white space of about a million characters exhausts the pattern's stack
            slow = Tokenizer.from_str(self._vocabulary)
            return np.array(slow.encode(text, add_special_tokens=False).ids, np.uint32)


load = lru_cache(maxsize=2)(Encoder)
