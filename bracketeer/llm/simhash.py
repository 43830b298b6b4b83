"""Near duplicates by SimHash fingerprints, found through Golay-code keys.

A 64-bit fingerprint is cut into segments of 22, 21 and 21 bits.  Where two
fingerprints differ in at most three bits, either some segment is equal and
another differs in at most one bit, or each of the three differs in one.  A
key holds the equal segment and a codeword of the other, or a codeword of each
segment.  For every segment that may differ, one side of the join takes its
home codeword and the other side all near ones.  Keys have 33 to 36 bits, so
fingerprints that do not belong together seldom meet, however many there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import accumulate, permutations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bracketeer.llm.components import connected_components
from bracketeer.llm.golay import homes, near
from bracketeer.llm.texts import map_texts
from bracketeer.session import checkpoint_root

MAX_BITS = 3


def simhash(text: str, shingle: int = 3) -> int:
    """The signed 64-bit fingerprint of a text; 0 for a text without words.

    Words are separated by ASCII white space and compared without the case of
    A-Z.  A bit is set where it is set in over half the hashes of the shingles.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = [e - 1 for e in accumulate(len(w) + 1 for w in words)]
    starts = [0, *(e + 1 for e in ends)]
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, ends[shingle - 1:] or ends[-1:])], dtype="<u8")
    count = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 65536):
        bits = np.unpackbits(hashes[at:at + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        count += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(count * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """The id and ``fingerprint`` (long) of every row's whole text."""
    return map_texts(docs, id_col, text_col, lambda: lambda text: (simhash(text, shingle),), "fingerprint long")


def _keys(prints: np.ndarray, side: int) -> Iterator[np.ndarray]:
    """The keys of fingerprints, a row for each; negative ones stand for nothing.

    Side 0 spreads the first segment where all three differ, side 1 all others that may differ.
    """
    word = prints.view(np.uint64)
    cut = [(word >> np.uint64(at) & np.uint64((1 << n) - 1)).astype(np.int64)[:, None] for at, n in ((0, 22), (22, 21), (43, 21))]
    home = [homes(c[:, 0])[:, None] for c in cut]
    spread = [np.sort(near(c[:, 0]), axis=1) for c in cut]
    for many in spread:
        many[:, 1:][many[:, 1:] == many[:, :-1]] = -1
    for kind, (same, other) in enumerate(permutations(range(3), 2)):
        yield kind << 36 | cut[same] << 12 | (spread if side else home)[other]
    first, second, third = (home[0], *spread[1:]) if side else (spread[0], *home[1:])
    for one in second.T:
        yield 6 << 36 | first << 24 | one[:, None] << 12 | third


def _keyed(side: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows of key, node and fingerprint for one side of the join."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 8192):
                batch = whole.slice(at, 8192)
                node, print_ = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
                for keys in _keys(print_, side):
                    row, column = np.nonzero(keys >= 0)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys[row, column]), pa.array(node[row]), pa.array(print_[row])], names=["key", "node", "print"])

    return run


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of nodes whose fingerprints differ in one to three bits.

    ``prints`` has a long ``node`` and a long ``print``, each fingerprint once.
    """
    left, right = (prints.select("node", "print").mapInArrow(_keyed(side), "key long, node long, print long").alias(name)
                   for side, name in ((0, "l"), (1, "r")))
    differ = F.bit_count(F.col("l.print").bitwiseXOR(F.col("r.print")))
    return (
        left.join(right, (F.col("l.key") == F.col("r.key")) & (F.col("l.print") < F.col("r.print")) & (differ <= MAX_BITS))
        .select(F.col("l.node").alias("a"), F.col("r.node").alias("b")).distinct()
    )


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """For every row: its id, ``fingerprint`` (long) and ``component_id``.

    Fingerprints link at three differing bits or fewer; ``component_id`` is
    the smallest id reachable over such links.  Equal fingerprints are one
    node of the graph, so a group of copies costs one row, whatever its size.
    Texts without words share fingerprint 0.  Rows with a null id get a
    fingerprint and, unless others with an id share or link to it, a null
    component.
    """
    checkpoint_root(docs.sparkSession)
    prints = fingerprints(docs, id_col, text_col, shingle).checkpoint()
    nodes = prints.groupBy(F.col("fingerprint").alias("print")).agg(F.min(id_col).alias("node")).checkpoint()
    roots = connected_components(fingerprint_links(nodes.where("node is not null")))
    groups = nodes.join(roots, "node", "left").select(
        "print", F.coalesce("component", "node").alias("component_id")).checkpoint()
    return prints.join(groups, F.col("fingerprint") == F.col("print")).drop("print")
