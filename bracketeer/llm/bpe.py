"""Byte-level BPE over texts of any length as a reduction over a tree of halves.

The split pattern starts a new match at every space that follows a letter or
digit, whatever stands around the two: no match runs from a letter or digit
into a space, and none looks further than one character ahead.  Such a space
is a safe cut.  Where two encoded halves meet, the stretch from the last safe
cut before the seam to the first one after it is encoded anew; the tokens
outside it are those of the whole text.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable

import numpy as np
import tiktoken
from pyspark.sql import DataFrame

from bracketeer.llm.texts import map_texts

RANKS_FILE = "byte_bpe_50k.tiktoken"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class TreeTokenizer:
    """Encodes and decodes by halves; ``leaf`` is the longest stretch encoded at once."""

    def __init__(self, ranks: bytes, leaf: int = 8192, window: int = 32):
        pairs = (line.split() for line in ranks.splitlines() if line)
        self._bpe = tiktoken.Encoding("ranks", pat_str=SPLIT, special_tokens={},
                                      mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})
        self._leaf, self._window = leaf, window

    def encode(self, text: str) -> list[int]:
        return self._encode(text, 0, len(text))

    def _encode(self, text: str, start: int, end: int) -> list[int]:
        if end - start <= self._leaf:
            return self._bpe.encode_ordinary(text[start:end])
        seam = (start + end) // 2
        left, right = self._encode(text, start, seam), self._encode(text, seam, end)
        a, b = self._cut(text, seam, start), self._cut(text, seam, end)
        encode = self._bpe.encode_ordinary
        kept = len(left) - len(encode(text[a:seam]))
        return left[:kept] + encode(text[a:b]) + right[len(encode(text[seam:b])):]

    def _cut(self, text: str, seam: int, limit: int) -> int:
        """The safe cut nearest to the seam on the side of ``limit``, or ``limit``; the window doubles until it has one."""
        reach = self._window
        while True:
            if limit < seam:
                low = max(limit, seam - reach)
                for at in range(seam - 1, low, -1):
                    if text[at] == " " and text[at - 1].isalnum():
                        return at
                if low == limit:
                    return limit
            else:
                high = min(limit, seam + reach)
                for at in range(seam + 1, high):
                    if text[at] == " " and text[at - 1].isalnum():
                        return at
                if high == limit:
                    return limit
            reach *= 2

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of the ids, joined half by half."""
        if len(ids) <= self._leaf:
            return self._bpe.decode_bytes(ids)
        return self.decode(ids[:len(ids) // 2]) + self.decode(ids[len(ids) // 2:])


def read_ranks(folder: str | None = None) -> bytes:
    """The rank file's content; ``folder`` defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as f:
        return f.read()


def tokenize(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text",
             decode: bool = False) -> DataFrame:
    """For every row: its id, ``n_tokens`` and ``ids``, little-endian unsigned 32-bit integers.

    With ``decode``, ``decoded`` has the bytes that the ids stand for.  Null
    and empty texts have no tokens.  The rank file, of fixed size, is shipped
    to each executor once.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(ranks)

    def make() -> Callable[[str], tuple]:
        tokenizer = TreeTokenizer(shipped.value)

        def of(text: str) -> tuple:
            ids = tokenizer.encode(text)
            return (len(ids), np.array(ids, dtype="<u4").tobytes(), *([tokenizer.decode(ids)] if decode else []))

        return of

    return map_texts(docs, id_col, text_col, make, "n_tokens long, ids binary" + ", decoded binary" * decode)
