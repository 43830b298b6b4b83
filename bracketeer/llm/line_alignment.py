"""Removing passages of fifty words that a document shares with an earlier one, wherever in a line they start or end.

Each passage is known by a hash of its fifty words.  Hashing one at every word
of a corpus would take more space than its texts, so shorter runs of words
come first: of the runs of 25 words in a passage, the one with the least hash
stands for it.  Two equal passages have the same one, so only where it occurs
in several documents are whole passages hashed and compared.

Every later document with a passage is aligned with the first one that has it,
so a passage in a thousand documents makes a thousand pairs, not half a
million.  The alignment is a patience diff of the blocks in common, so that
shorter runs, such as headings, cannot displace one.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bracketeer.llm.texts import map_texts
from bracketeer.session import checkpoint_root

LEAST_WORDS = 50
RUN = LEAST_WORDS // 2
MOST_SENT = 1_000_000  # ids that go to every task
FACTOR = 0x9E3779B97F4A7C15  # odd, so that it has an inverse among 64-bit numbers
MIX = 0xD6E8FEB86659FD93
LONG = 1 << 18
KEPT_POWERS: list[tuple[np.ndarray, np.ndarray]] = []
IN_WORD = np.array([not chr(b).isspace() or b >= 128 for b in range(256)])
WIDE_SPACE = re.compile("|".join(chr(c) for c in range(128, 0x3001) if chr(c).isspace()).encode())


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the factor and of its inverse, ``n`` or more of each; those for common lengths are kept."""
    if n > LONG or not KEPT_POWERS:
        found = tuple(np.cumprod(np.append(np.uint64(1), np.full(max(n, LONG), f, np.uint64)), dtype=np.uint64)
                      for f in (FACTOR, pow(FACTOR, -1, 1 << 64)))
        if n > LONG:
            return found
        KEPT_POWERS.append(found)
    return KEPT_POWERS[0]


def _span_hashes(items: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the items between each start and end, wherever they stand."""
    power, inverse = _powers(len(items))
    sums = np.zeros(len(items) + 1, np.uint64)
    np.cumsum(items * power[:len(items)], out=sums[1:])
    return (sums[ends] - sums[starts]) * inverse[starts]


def hashed_words(text: str) -> np.ndarray:
    """The hash of each word."""
    data = text.encode("utf-8", "surrogatepass")
    if not text.isascii():
        data = WIDE_SPACE.sub(b" ", data)
    raw = np.frombuffer(data, np.uint8)
    inside = np.zeros(len(raw) + 2, np.int8)
    inside[1:-1] = IN_WORD[raw]
    edges = np.flatnonzero(np.diff(inside))
    found = _span_hashes(raw + np.uint64(1), edges[::2], edges[1::2])
    found ^= found >> np.uint64(32)  # so that sums of words are not sums of their letters
    found *= np.uint64(MIX)
    return found ^ found >> np.uint64(29)


def run_hashes(items: np.ndarray, words: np.ndarray | None, least: int) -> tuple[np.ndarray, np.ndarray]:
    """For each item, the hash and the end of the shortest run from it that has ``least`` words; none for the last ones.

    ``words`` has the number of words of each item; without it, each is one word.
    """
    if words is None:
        ends = np.arange(least, len(items) + 1)
    else:
        total = np.concatenate([[0], np.cumsum(words, dtype=np.int64)])
        ends = np.searchsorted(total, total[:-1] + least)
        ends = ends[ends <= len(items)]
    return _span_hashes(items, np.arange(len(ends)), ends), ends


def _marks(items: np.ndarray) -> np.ndarray:
    """For each passage, the least hash of the runs in it."""
    if len(items) < LEAST_WORDS:
        return np.zeros(0, np.int64)
    least, width, whole = run_hashes(items, None, RUN)[0].view(np.int64), 1, LEAST_WORDS - RUN + 1
    while width < whole:  # the least of a stretch is that of two shorter ones which cover it
        step = min(width, whole - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    return least


def _rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of pairs, sorted by their first number, whose second numbers rise."""
    tops, ends, back = [], [], []
    for k, (_, j) in enumerate(pairs):
        at = bisect_left(tops, j)
        tops[at:at + 1], ends[at:at + 1] = [j], [k]
        back.append(ends[at - 1] if at else None)
    out, k = [], ends[-1] if ends else None
    while k is not None:
        out.append(pairs[k])
        k = back[k]
    return out[::-1]


def patience_matches(a: Sequence, b: Sequence) -> list[tuple[int, int]]:
    """Positions of equal items in both sequences, in rising order.

    Items that occur once in each are anchors; the stretches between them are
    aligned in turn.  Where no item is unique, the n-th copies of an item
    match each other.
    """
    out, open_ = [], [(0, len(a), 0, len(b))]
    while open_:
        i, m, j, n = open_.pop()
        while i < m and j < n and a[i] == b[j]:
            out.append((i, j))
            i, j = i + 1, j + 1
        while i < m and j < n and a[m - 1] == b[n - 1]:
            m, n = m - 1, n - 1
            out.append((m, n))
        if i == m or j == n:
            continue
        once_a, once_b = Counter(a[i:m]), Counter(b[j:n])
        place = {x: k for k, x in enumerate(b[j:n], j) if once_b[x] == 1}
        anchors = _rising([(k, place[x]) for k, x in enumerate(a[i:m], i) if once_a[x] == 1 and x in place])
        if anchors:
            out += anchors
            edges = [(i - 1, j - 1), *anchors, (m, n)]
            open_ += [(p + 1, r, q + 1, s) for (p, q), (r, s) in zip(edges, edges[1:])]
        elif once_a.keys() & once_b.keys():
            counts: Counter = Counter()
            place = {}
            for k, x in enumerate(b[j:n], j):
                place[x, counts[x]] = k
                counts[x] += 1
            counts.clear()
            pairs = []
            for k, x in enumerate(a[i:m], i):
                if (x, counts[x]) in place:
                    pairs.append((k, place[x, counts[x]]))
                counts[x] += 1
            out += _rising(pairs)
    return sorted(out)


def common_lines(early: Sequence[int], late: Sequence[int], words: Sequence[int] | None = None) -> list[int]:
    """The items of ``late``, lines or single words, in passages of at least fifty words that ``early`` has in any place.

    ``words`` has the number of words of each item of ``late``; without it, each is one word.
    """
    late, early, sizes = np.asarray(late, np.uint64), np.asarray(early, np.uint64), None
    if words is not None:
        size, words = dict(zip(late.tolist(), words)), np.asarray(words, np.int64)
        sizes = np.array([size.get(x, LEAST_WORDS) for x in early.tolist()], np.int64)
    old, _ = run_hashes(early, sizes, LEAST_WORDS)
    new, ends = run_hashes(late, words, LEAST_WORDS)
    shared = np.isin(new, old)
    starts = shared.copy()
    starts[1:] &= ~np.isin(new[1:] * np.uint64(MIX) + new[:-1], old[1:] * np.uint64(MIX) + old[:-1])  # else the block before goes on
    open_ = np.flatnonzero(starts)
    old, aligned = old[np.isin(old, new[open_])].tolist(), np.zeros(len(new), bool)
    while len(open_):  # blocks that stand in another order are aligned in turn
        found = np.unique(new[open_[[j for _, j in patience_matches(old, new[open_].tolist())]]])
        same = np.isin(new[open_], found)  # further copies of a block go with it
        aligned[open_[same]] = True
        open_ = open_[~same]
    gone = np.flatnonzero(shared)
    gone = gone[aligned[starts][np.cumsum(starts)[gone] - 1]]
    edges = np.zeros(len(late) + 1, np.int64)
    np.add.at(edges, gone, 1)
    np.add.at(edges, ends[gone], -1)
    return np.flatnonzero(np.cumsum(edges[:-1])).tolist()


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stretches of passages that one of the given marks stands for: a hash of each stretch and those of its passages."""
    for batch in batches:
        stretches, passages, counts, sizes = [], [], [0], [np.zeros(1, np.int64)]
        for at in range(batch.num_rows):
            items = hashed_words(batch.column(1)[at].as_py())
            marks = _marks(items)
            shared = np.flatnonzero(np.isin(marks, batch.column(2)[at].values.to_numpy()))
            new = np.append(True, (np.diff(shared) > 1) | (np.diff(marks[shared]) != 0))[:len(shared)]
            starts = np.flatnonzero(new)
            size = np.diff(np.append(starts, len(shared)))
            stretches.append(_span_hashes(items, shared[starts], shared[starts] + size + LEAST_WORDS - 1).view(np.int64))
            passages.append(run_hashes(items, None, LEAST_WORDS)[0][shared].view(np.int64))
            counts.append(len(starts))
            sizes.append(size)
        lists = pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)), pa.int32()), pa.array(np.concatenate(passages)))
        found = pa.StructArray.from_arrays([pa.array(np.concatenate(stretches)), lists], names=["stretch", "passages"])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(np.cumsum(counts), pa.int32()), found)], names=["id", "found"])


def _aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Where the words in common start and end, by turns."""
    for batch in batches:
        cut = []
        for early, late in zip(batch.column(1), batch.column(2)):
            items = hashed_words(late.as_py())
            inside = np.zeros(len(items) + 2, np.int8)
            inside[np.array(common_lines(hashed_words(early.as_py()), items), np.int64) + 1] = 1
            cut.append(np.flatnonzero(np.diff(inside)))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cut, pa.list_(pa.int32()))], names=["id", "cut"])


def without_words(text: str, cut: Sequence[int]) -> tuple[str, int]:
    """The text without the words between each two positions in ``cut``, and how many lines lost words or went."""
    edges = np.zeros(len(text.split()) + 2, np.int64)
    np.add.at(edges, np.asarray(cut[::2], np.int64) + 1, 1)
    np.add.at(edges, np.asarray(cut[1::2], np.int64) + 1, -1)
    before = np.cumsum(np.cumsum(edges) > 0).tolist()  # how many of the first words go
    kept, at, removed = [], 0, 0
    for line in text.split("\n"):
        end = at + len(line.split())
        n = before[end] - before[at]
        if n and n < end - at:
            words = [w for i, w in enumerate(re.findall(r"\s*\S+", line), at) if before[i] == before[i + 1]]
            line = "".join(words) if before[at] == before[at + 1] else "".join(words).lstrip()
        if not (n and n == end - at) and not (at == end and 0 < at < len(before) - 2 and before[at + 1] - before[at - 1] == 2):
            kept.append(line)
            removed += n > 0
        else:
            removed += 1
        at = end
    return "\n".join(kept), removed


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(text, 0) if cut is None else without_words(text, cut) for text, cut in zip(*(c.to_pylist() for c in batch.columns[1:]))]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.int32())],
                                         names=[batch.schema[0].name, "text", "removed"])


def _among(rows: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows with one of the ids, or without (``left_anti``).

    Ids that fit into every task are sent there, so that the other texts are
    not shuffled.  More ids are joined by a shuffle.
    """
    return rows.join(F.broadcast(ids) if ids.count() <= MOST_SENT else ids, "id", how)


def remove_shared_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row its id, ``text`` without the passages that an earlier document has, and ``removed``, how many lines lost words.

    The document with the smaller id is the earlier one.  A null text stays
    null; rows with a null id stay as they are.  Ids are taken as unique.
    """
    checkpoint_root(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    marks = map_texts(texts, "id", "text", lambda: lambda text: (np.unique(_marks(hashed_words(text))),), "marks array<long>").checkpoint().select(
        "id", F.explode("marks").alias("mark"))
    shared = marks.join(marks.groupBy("mark").count().where("count > 1"), "mark").groupBy("id").agg(F.collect_list("mark").alias("marks")).checkpoint()
    found = _among(texts, shared.select("id")).join(shared, "id").select("id", "text", "marks").mapInArrow(
        _passages, f"id {kind}, found array<struct<stretch: bigint, passages: array<bigint>>>").checkpoint().select("id", F.inline("found"))
    passages = found.groupBy("stretch").agg(F.min("id").alias("own"), F.count(F.lit(1)).alias("n"), F.first("passages").alias("passages")).select(
        "stretch", "own", "n", F.explode("passages").alias("passage"))  # once for all copies of a stretch
    firsts = passages.groupBy("passage").agg(F.min("own").alias("first"), F.sum("n").alias("all")).where("all > 1")
    known = passages.join(firsts, "passage").where("own > first or n > 1").select("stretch", "first").distinct()
    pairs = found.select("id", "stretch").join(known, "stretch").where("id > first").select("id", "first").distinct().checkpoint()
    early, late = (_among(texts, pairs.select(F.col(name).alias("id")).distinct()) for name in ("first", "id"))
    cut = (
        pairs.join(early.select(F.col("id").alias("first"), F.col("text").alias("early")), "first")
        .join(late.withColumnRenamed("text", "late"), "id").select("id", "early", "late")
        .mapInArrow(_aligned, f"id {kind}, cut array<int>")
        .groupBy("id").agg(F.flatten(F.collect_list("cut")).alias("cut"))
    )
    rows, changed = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), pairs.select("id").distinct()
    shorter = _among(rows, changed).join(cut, "id").select(F.col("id").alias(id_col), "text", "cut").mapInArrow(
        _cut, f"`{id_col}` {kind}, text string, removed int")
    return shorter.union(_among(rows, changed, "left_anti").select("id", "text", F.lit(0)))
