"""Aligning the tokens of two tokenizers over the same text.

Both tokenizers treat what stands before and after a single space between
other characters on its own.  So a text is cut there, and each distinct
stretch is encoded and aligned once for all places where it stands.  Within a
stretch, the decoded bytes of the tokens say where each one ends, also where a
token holds only a part of a character.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
from array import array
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string
from tokenizers import Tokenizer

from bracketeer.session import run_path

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
CUT = re.compile(r"(?<=\S) (?=\S)")
BLOCK_CHARS, MOST_KNOWN = 1 << 24, 1 << 18  # characters of texts that share a table of pairs; stretches that a task remembers


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: itself if printable, else the next free one from 256."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Alignment(NamedTuple):
    """The tokens of one stretch: how many, their groups as text, and the linked pairs of ids, the first one in the upper bits."""

    n_a: int
    n_b: int
    n_groups: int
    groups: str
    links: tuple[int, ...]


class Aligner:
    """Encodes stretches by a byte-level tokenizer (A) and a tokenizer of pieces (B), and aligns their tokens."""

    def __init__(self, byte_file: str, piece_model: bytes):
        self._a = Tokenizer.from_str(byte_file)
        self._a.encode_special_tokens = True
        letters = byte_letters()
        self._a_bytes = {i: bytes(letters.get(c, 0) for c in token) for token, i in self._a.get_vocab(with_added_tokens=False).items()}
        self._b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self._b_bytes = [bytes([int(piece[3:5], 16)]) if self._b.is_byte(i) else piece.replace("▁", " ").encode()
                         for i, piece in enumerate(map(self._b.id_to_piece, range(self._b.get_piece_size())))]

    def align(self, stretch: str) -> Alignment | None:
        """The alignment of a space and the stretch; None where the tokens' bytes are not those of the text."""
        text = " " + stretch
        a_ids, b_ids = self._a.encode(text, add_special_tokens=False).ids, self._b.encode(stretch)
        a_bytes, b_bytes = [self._a_bytes[i] for i in a_ids], [self._b_bytes[i] for i in b_ids]
        if not b"".join(a_bytes) == b"".join(b_bytes) == text.encode("utf-8", "surrogatepass"):
            return None
        if len(a_ids) == len(b_ids) == 1:
            return Alignment(1, 1, 1, f"{a_ids[0]}|{b_ids[0]}", (a_ids[0] << 32 | b_ids[0],))
        a_ends, b_ends = list(accumulate(map(len, a_bytes))), list(accumulate(map(len, b_bytes)))
        groups, links, i, j, first_i, first_j = [], [], 0, 0, 0, 0
        while i < len(a_ends):
            links.append(a_ids[i] << 32 | b_ids[j])
            end_a, end_b = a_ends[i], b_ends[j]
            i, j = i + (end_a <= end_b), j + (end_b <= end_a)
            if end_a == end_b:
                if i - first_i == j - first_j == 1:
                    groups.append(f"{a_ids[first_i]}|{b_ids[first_j]}")
                else:
                    groups.append(",".join(map(str, a_ids[first_i:i])) + "|" + ",".join(map(str, b_ids[first_j:j])))
                first_i, first_j = i, j
        return Alignment(len(a_ids), len(b_ids), len(groups), ";".join(groups), tuple(links))


class Stretches(dict):
    """Numbers the stretches that a task has met, and keeps their alignments in flat arrays.

    A task meets some hundred thousand stretches.  Objects for each one's links
    and groups would take several times as much memory as the numbers in them.
    """

    def __init__(self, aligner: Aligner):
        super().__init__()
        self._aligner, self._broken = aligner, set()
        self.counts = array("i"), array("i"), array("i")  # tokens of both kinds, and groups
        self._groups, self._group_ends = bytearray(), array("q", [0])
        self._links, self.n_links = array("q"), array("i")

    def __missing__(self, stretch: str) -> int:
        self[stretch] = at = len(self)
        found = self._aligner.align(stretch)
        if found is None:
            self._broken.add(at)
            found = Alignment(0, 0, 0, "", ())
        for column, value in zip(self.counts, found):
            column.append(value)
        self._groups += found.groups.encode()
        self._group_ends.append(len(self._groups))
        self._links.extend(found.links)
        self.n_links.append(len(found.links))
        return at

    def of(self, text: str) -> array:
        """The numbers of a text's stretches in order; none where one has no alignment."""
        found = array("i", [self[x] for x in CUT.split(text)] if text else [])
        return found if self._broken.isdisjoint(found) else array("i")

    def digest(self, text: array) -> str:
        """The digest of the groups of a text, given as :meth:`of` returns it."""
        groups, ends = self._groups, self._group_ends
        return hashlib.sha256(b";".join([groups[ends[i]:ends[i + 1]] for i in text])).hexdigest() if text else ""

    def links(self, used: np.ndarray) -> np.ndarray:
        """The links of the stretches that are marked as used, in order."""
        return np.frombuffer(self._links, np.int64)[np.repeat(used, self.n_links)] if self._links else np.zeros(0, np.int64)


def read_vocabularies(folder: str | None = None) -> tuple[str, bytes]:
    """Both tokenizers' files; ``folder`` defaults to the environment's TOKENIZER_DIR."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_FILE), encoding="utf-8") as a, open(os.path.join(folder, PIECE_FILE), "rb") as b:
        return a.read(), b.read()


BLOCK = ("block long, docs array<struct<id:{0},n_a:long,n_b:long,n_groups:long,n_links:long,groups_sha256:string,size:long>>, stretches binary, "
         "ends binary, links binary, pairs array<long>, times array<long>")
ALIGNED = "`{1}` {0}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def _between(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The sum of the values up to each end from the one before."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return np.diff(total[ends], prepend=0)


def _block(known: Stretches, ids: list, texts: list[array], schema: pa.Schema) -> pa.RecordBatch:
    """One row for some documents: their numbers, and their links by way of the stretches and pairs that occur in them."""
    ends = np.cumsum([len(t) for t in texts])
    found = np.concatenate([np.frombuffer(t, np.int32) for t in texts if t] or [np.zeros(0, np.int32)])
    sums = [_between(np.array(column, np.int32)[found], ends).tolist() for column in (*known.counts, known.n_links)]
    times = np.bincount(found, minlength=len(known))
    used = times > 0
    sizes = np.array(known.n_links, np.int32)[used]
    pairs, links = np.unique(known.links(used), return_inverse=True)
    links = links.astype(np.int32)
    counts = np.zeros(len(pairs), np.int64)
    np.add.at(counts, links, np.repeat(times[used], sizes))
    local = (np.cumsum(used, dtype=np.int32) - 1)[found]
    docs = [dict(zip(("id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "size"), row))
            for row in zip(ids, *sums, map(known.digest, texts), map(len, texts))]
    binary = [x.astype(np.int32, copy=False).tobytes() for x in (local, np.cumsum(sizes), links)]
    return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip([uuid.uuid4().int >> 65, docs, *binary, pairs, counts], schema)], schema=schema)


def _scored(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """One row a document from blocks whose pairs have their counts in the whole corpus."""
    for batch in batches:
        for row in range(batch.num_rows):
            docs, known = batch.column(0)[row].values, batch.column(4)[row].values
            stretches, ends, links = (np.frombuffer(batch.column(i)[row].as_py(), np.int32) for i in (1, 2, 3))
            doc_ends = np.cumsum(docs.field("size").to_numpy())
            sums = []
            for name in ("best", "total"):
                of_pair = np.zeros(len(known), np.int64)
                if len(known):
                    of_pair[known.field("at").to_numpy()] = known.field(name).to_numpy()
                sums.append(pa.array(_between(_between(of_pair[links], ends)[stretches], doc_ends)))
            columns = [docs.field(i) for i in range(5)] + sums + [docs.field("groups_sha256")]
            yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, schema)], schema=schema)


def align_tokens(docs: DataFrame, vocabularies: tuple[str, bytes], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row its id and how the tokens of its text's two encodings fit together.

    ``n_a`` and ``n_b`` count the tokens.  Bytes where tokens of both end cut
    them into ``n_groups`` groups, whose ids ``groups_sha256`` digests.  Tokens
    with bytes in common are linked: ``n_links``.  A pair of ids counts as often
    as it is linked in all texts; ``count_sum`` adds that up over the links, and
    ``n_best`` are the links whose pair is the most frequent one of its second id.

    Null and empty texts, and those that an encoding cannot give back, have no
    tokens: zeros and an empty digest.  Equal rows each count.  The vocabularies,
    of fixed size, are shipped to each executor once.
    """
    spark = docs.sparkSession
    shipped = spark.sparkContext.broadcast(vocabularies)
    kind = docs.schema[id_col].dataType.simpleString()
    stored, result = _parse_datatype_string(BLOCK.format(kind)), _parse_datatype_string(ALIGNED.format(kind, id_col))
    block_schema, result_schema = to_arrow_schema(stored), to_arrow_schema(result)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*shipped.value)
        known, ids, texts, size = Stretches(aligner), [], [], 0
        for batch in batches:
            for key, text in zip(*batch.columns):
                text = text.as_py()
                ids.append(key.as_py())
                texts.append(known.of(text))
                size += len(text)
                if size > BLOCK_CHARS or len(known) > MOST_KNOWN:
                    yield _block(known, ids, texts, block_schema)
                    known, ids, texts, size = Stretches(aligner) if len(known) > MOST_KNOWN else known, [], [], 0
        if ids:
            yield _block(known, ids, texts, block_schema)

    path = run_path(spark, "aligned_tokens")
    docs.select(id_col, F.coalesce(F.col(text_col), F.lit("")).alias("text")).mapInArrow(blocks, stored).write.parquet(path)
    found = spark.read.schema(stored).parquet(path)
    pairs = found.select("block", F.posexplode(F.arrays_zip("pairs", "times")).alias("at", "x")).select("block", "at", "x.pairs", "x.times")
    totals = pairs.groupBy("pairs").agg(F.sum("times").alias("total"))
    second = F.col("pairs").bitwiseAND(F.lit((1 << 32) - 1))
    most = F.broadcast(totals.groupBy(second.alias("second")).agg(F.max("total").alias("most")))  # as many rows as the second vocabulary at most
    rated = totals.join(most, second == F.col("second")).select("pairs", "total", (F.col("total") == F.col("most")).cast("long").alias("best"))
    # A block with its pairs takes tens of megabytes, so there is a task for each of them, however many there are.
    parts = max(spark.sparkContext.defaultParallelism, found.count())
    known = pairs.select("block", "at", "pairs").join(rated, "pairs").repartition(parts, "block").groupBy("block").agg(
        F.collect_list(F.struct("at", "total", "best")).alias("known"))
    return found.repartition(parts, "block").join(known.hint("merge"), "block", "left").select(
        "docs", "stretches", "ends", "links", F.coalesce("known", F.array().cast("array<struct<at:int,total:long,best:long>>")).alias("known")).mapInArrow(
        lambda batches: _scored(batches, result_schema), result)
