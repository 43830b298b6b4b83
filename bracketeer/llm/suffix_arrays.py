"""Removing strings of a hundred bytes that stand earlier in the corpus, found with suffix arrays.

One array over a whole corpus would need one machine, so suffixes meet by what
they hold.  Each window of a hundred bytes is known by the least hash among
its strings of 24 bytes.  Equal windows have the same one, so only windows
whose mark occurs again elsewhere can repeat.  A stretch of windows with one
mark travels to that mark's task, which sorts the suffixes of all stretches it
gets, some megabytes at a time, and compares neighbours.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bracketeer.session import checkpoint_root

GRAM = 24
FACTOR, MIX = 0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9
MOST_PLACES = 20_000  # of a mark whose stretches travel together; beyond, each window travels by its own hash
HELD_BYTES, SORTED_BYTES = 1 << 24, 1 << 20  # of stretches that a task compares before they travel, and sorts at once


def _sliding(values: np.ndarray, width: int, pick: Callable) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` values in a row."""
    done = 1
    while done * 2 <= width:
        values, done = pick(values[:-done], values[done:]), done * 2
    return values if done == width else pick(values[:done - width], values[width - done:])


def window_marks(text: bytes, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all strings of 24 bytes, and for each window of ``least`` bytes the smallest of those in it."""
    hashes, size = np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1), 1
    while size < 8:
        hashes = hashes[:-size] * np.uint64(pow(FACTOR, size, 1 << 64)) + hashes[size:]
        size *= 2
    eights, eight_on = hashes, np.uint64(pow(FACTOR, 8, 1 << 64))
    for at in range(8, GRAM, 8):
        hashes = hashes[:-8] * eight_on + eights[at:]
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(MIX)
    hashes ^= hashes >> np.uint64(29)
    return hashes, _sliding(hashes, least - GRAM + 1, np.minimum)


def _marks(least: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A text's marks, and in how many places of it they stand: 1, or 2 for more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = least - GRAM + 1
        for batch in batches:
            rows, marks, places = [], [np.zeros(0, np.int64)], [np.zeros(0, np.int8)]
            for row, text in enumerate(batch.column(1)):
                hashes, smallest = window_marks(text.as_py(), least)
                edge = np.zeros(width - 1, np.uint64)
                there = hashes == _sliding(np.concatenate([edge, smallest, edge]), width, np.maximum)
                found = np.sort(hashes[there].view(np.int64))
                new = np.flatnonzero(np.diff(found, prepend=found[0] - 1))
                rows.append((row, len(new)))
                marks.append(found[new])
                places.append(np.minimum(np.diff(new, append=len(found)), 2).astype(np.int8))
            at = np.repeat(*np.array(rows, np.int64).reshape(-1, 2).T)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at)), *map(pa.array, map(np.concatenate, (marks, places)))],
                                             names=["id", "mark", "places"])

    return run


def _stretches(least: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Where windows with a shared mark start, how many follow each other, and their bytes.

    Of equal stretches in a task only the first keeps its bytes.  The others
    are known to repeat it.  ``again`` says that the mark stands more than once in the text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, repeats, size = {}, [], 0

        def rows(found: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
            columns = zip(zip(*found), (pa.int64(), kind, pa.int32(), pa.int32(), pa.bool_(), pa.binary()))
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in columns], names=["key", "id", "start", "n", "again", "bytes"])

        for batch in batches:
            kind = batch.schema[0].type
            for key, text, shared, common, again in zip(*batch.columns):
                key, text = key.as_py(), text.as_py()
                smallest = window_marks(text, least)[1].view(np.int64)
                starts = np.flatnonzero(np.diff(smallest, prepend=smallest[0] - 1))
                counts = np.diff(starts, append=len(smallest))
                marks = smallest[starts]
                alone, known, twice = (np.isin(marks, x.values.to_numpy()) if len(x) else np.zeros(len(marks), bool) for x in (common, shared, again))
                chosen = np.flatnonzero(alone | known)
                for mark, start, n, each, more in zip(*(x[chosen].tolist() for x in (marks, starts, counts, alone, twice))):
                    for at in range(start, start + n) if each else (start,):
                        count = 1 if each else n
                        part = text[at:at + count + least - 1]
                        new = (xxhash.xxh3_64_intdigest(part) >> 1 if each else mark, key, at, count, more and not each, part)
                        old = held.get(part)
                        if old is None:
                            held[part] = new
                            size += len(part)
                        else:
                            held[part] = min(old, new, key=lambda row: row[1:3])
                            late = max(new, old, key=lambda row: row[1:3])
                            if late[1:3] != held[part][1:3]:
                                repeats.append((mark ^ at, *late[1:4], False, None))
                if size + 64 * len(repeats) > HELD_BYTES:
                    yield rows([*held.values(), *repeats], kind)
                    held, repeats, size = {}, [], 0
        if held:
            yield rows([*held.values(), *repeats], kind)

    return run


def _ranked(first: np.ndarray, second: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of pairs of numbers up to ``most``, and the rank of each pair in that order, equal pairs alike."""
    bits = most.bit_length()
    if 3 * bits < 64:  # a sort of plain numbers that end in their places is many times faster
        rows = np.sort(first << 2 * bits | second << bits | np.arange(len(first)))
        order, pairs = rows & (1 << bits) - 1, rows >> bits
        new = np.diff(pairs, prepend=pairs[:1]) != 0
    else:
        order = np.lexsort((second, first))
        new = np.diff(first[order], prepend=first[order[:1]]) != 0
        new |= np.diff(second[order], prepend=second[order[:1]]) != 0
    return order, np.cumsum(new)


def _eights(text: np.ndarray, kind: str) -> np.ndarray:
    """The eight numbers from each place on, read as one; zeros follow the text."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    return np.ndarray(len(text), kind, padded, strides=(1,)).astype(np.uint64)


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """The places of ``text`` (numbers from 1 to 255) in the order of the suffixes from there, by ``depth`` numbers at least.

    Zeros may stand between texts; suffixes that are equal up to there come in any order.

    Two stages: suffixes smaller than the one after them are sorted directly.
    Then a scan over the buckets of suffixes with one first number puts all
    others in their places: such a suffix follows from the one after it, which
    stands in an earlier bucket, or earlier in its own.
    """
    n = len(text)
    if not n:
        return np.zeros(0, np.int64)
    ends = np.append(np.flatnonzero(np.diff(text.astype(np.int16))), n - 1)  # of runs of one number
    rises = np.append(text[ends[:-1]] < text[ends[:-1] + 1], False)
    small = np.repeat(rises, np.diff(ends, prepend=-1))

    most = max(n, 1 << 20)
    first = _eights(text, ">u8") >> np.uint64(24)  # five numbers
    ranks, known = np.empty(n, np.int64), 5
    order, values = _ranked((first >> np.uint64(20)).astype(np.int64), (first & np.uint64((1 << 20) - 1)).astype(np.int64), most)
    ranks[order] = values
    while known < 20:  # the direct sort takes them in steps
        order, values = _ranked(ranks, np.concatenate([ranks[known:] + 1, np.zeros(min(known, n), np.int64)]), most)
        ranks = np.empty(n, np.int64)
        ranks[order], known = values, known * 2
    direct = np.flatnonzero(small)
    order, group = _ranked(ranks[direct], np.zeros(len(direct), np.int64), most)
    direct, done = direct[order], known
    while done < depth and len(direct) and group[-1] + 1 < len(direct):
        after = np.where(direct + done < n, ranks[np.minimum(direct + done, n - 1)] + 1, 0)
        order, group = _ranked(group, after, most)
        direct, done = direct[order], done + known

    buckets: list[list[np.ndarray]] = [[] for _ in range(256)]
    buckets[text[-1]].append(np.array([n - 1]))
    small_ends = np.searchsorted(text[direct], np.arange(257))
    out = []
    for value in np.flatnonzero(np.bincount(text, minlength=256)).tolist():
        wave, found = np.concatenate([np.zeros(0, np.int64), *buckets[value]]), []
        while len(wave):
            found.append(wave)
            before = wave[wave > 0] - 1
            wave = before[text[before] == value]
        found.append(direct[small_ends[value]:small_ends[value + 1]])
        bucket = np.concatenate(found)
        out.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[text[before] > value]
        before = before[np.argsort(text[before], kind="stable")]
        edges = np.searchsorted(text[before], np.arange(value + 1, 257))
        for above, (start, end) in enumerate(zip(edges[:-1], edges[1:]), value + 1):
            if start < end:
                buckets[above].append(before[start:end])
    return np.concatenate(out)


def common_prefixes(text: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """How many numbers each suffix in ``order`` shares with the one before it, up to ``most``; 0 for the first."""
    eights = np.concatenate([_eights(text, "<u8"), np.zeros(most, np.uint64)])
    shared, open_ = np.zeros(len(order), np.int64), np.arange(1, len(order))
    for at in range(0, most, 8):
        differ = eights[order[open_] + at] ^ eights[order[open_ - 1] + at]
        lowest = differ & (~differ + np.uint64(1))
        shared[open_] += np.where(differ == 0, 8, np.bitwise_count(lowest - np.uint64(1)) // 8)
        open_ = open_[differ == 0]
    return np.minimum(shared, most)


def repeated_windows(texts: Sequence[bytes], ranks: Sequence[int], least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that stand earlier in the corpus: which text they are in, where they start there, and how many they are.

    ``ranks`` says which place in the corpus comes first: the window at ``i``
    of a text has the text's rank plus ``i``.
    """
    sizes = np.array([len(t) + 1 for t in texts])
    joined = np.frombuffer(b"\xff".join([*texts, b""]), np.uint8) + np.uint8(1)  # no text holds 255
    begins = np.cumsum(sizes) - sizes
    left = np.repeat(begins + sizes - 1, sizes) - np.arange(len(joined))
    rank = np.repeat(np.array(ranks, np.int64) - begins, sizes) + np.arange(len(joined))
    order = suffix_array(joined, least)
    order = order[left[order] >= least]
    groups = np.flatnonzero(common_prefixes(joined, order, least) < least)
    first = np.repeat(np.minimum.reduceat(rank[order], groups), np.diff(groups, append=len(order)))
    late = np.sort(order[rank[order] > first])
    edges = np.flatnonzero(np.diff(late, prepend=-2) != 1)
    text = np.searchsorted(begins, late[edges], "right") - 1
    return text, late[edges] - begins[text], np.diff(edges, append=len(late))


def _repeats(least: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Where repeated windows start and how many follow each other, from stretches in the order of their keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, held, size, last = {}, {}, 0, None  # stretches of the current mark, and of earlier ones
        out: list[tuple] = []

        def close() -> None:
            """Keep the current mark's stretches, unless it is a single one in which no window can repeat."""
            nonlocal size
            if len(group) > 1 or any(again for _, again in group.values()):
                held.update((text, place) for text, (place, _) in group.items())
                size += sum(map(len, group))
            group.clear()

        def sort() -> None:
            nonlocal size
            if held:
                texts, places = list(held), list(held.values())
                ranks = {key: i << 31 for i, key in enumerate(sorted({place[0] for place in places}))}
                found = repeated_windows(texts, [ranks[key] + at for key, at, _ in places], least)
                out.extend((places[i][0], places[i][1] + at, n) for i, at, n in zip(*(x.tolist() for x in found)))
            held.clear()
            size = 0

        def rows() -> pa.RecordBatch:
            columns = zip(list(zip(*out)) or [()] * 3, (kind, pa.int32(), pa.int32()))
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in columns], names=["id", "start", "n"])

        for batch in batches:
            kind = batch.schema[1].type
            for mark, key, at, n, again, text in zip(*(c.to_pylist() for c in batch.columns)):
                place = (key, at, n)
                if text is None:
                    out.append(place)
                    continue
                if mark != last:
                    close()
                    if size > SORTED_BYTES:
                        sort()
                last, old = mark, group.get(text)
                if old and old[0] != place:
                    out.append(max(old[0], place))
                group[text] = (min(old[0], place), old[1] or again) if old else (place, again)
            yield rows()
            out.clear()
        close()
        if held:
            sort()
            yield rows()

    return run


def _cut(least: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The bytes left of each text, and where the removed runs start and end."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed = [], []
            for text, cut in zip(batch.column(1), batch.column(2)):
                text, runs = text.as_py(), []
                for start, n in zip(*(cut.values.field(i).to_pylist() for i in (0, 1))) if cut.is_valid else ():
                    if runs and start <= runs[-1]:
                        runs[-1] = max(runs[-1], start + n + least - 1)
                    else:
                        runs += [start, start + n + least - 1]
                edges = [0, *runs, len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                removed.append(runs)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.binary()), pa.array(removed, pa.list_(pa.int32()))],
                                             names=[batch.schema[0].name, "kept", "removed"])

    return run


def remove_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 100) -> DataFrame:
    """Per row its id, ``kept``, the bytes of its text that no string of ``least`` bytes repeats, and ``removed``.

    A string repeats another that starts in a text with a smaller id, or earlier
    in the same text.  ``removed`` has the start and end of each removed run, by
    turns.  Null texts are empty.  Rows that repeat an id and its text are one
    document.  Texts without an id, and different texts with one id, have no
    place in the order: they stay whole and nothing is compared with them.
    """
    checkpoint_root(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    placed = texts.where("id is not null")  # both joins below read this one shuffle of the texts
    marks = placed.where(F.octet_length("text") >= least).mapInArrow(_marks(least), f"id {kind}, mark long, places byte")
    shared = marks.groupBy("mark").agg(F.sum("places").alias("places")).where("places > 1")
    digest = F.xxhash64("text")
    unclear = texts.groupBy("id").agg(F.min(digest).alias("one"), F.max(digest).alias("other")).where("one <> other").select("id")
    common = F.col("s.places") > MOST_PLACES
    own = marks.alias("m").join(shared.alias("s"), "mark").groupBy("id").agg(
        F.collect_list(F.when(~common, F.col("mark"))).alias("shared"), F.collect_list(F.when(common, F.col("mark"))).alias("common"),
        F.collect_list(F.when(F.col("m.places") > 1, F.col("mark"))).alias("again"))
    repeats = (
        placed.join(own.join(unclear, "id", "left_anti"), "id").select("id", "text", "shared", "common", "again")
        .mapInArrow(_stretches(least), f"key long, id {kind}, start int, n int, again boolean, bytes binary")
        .repartition("key").sortWithinPartitions("key").mapInArrow(_repeats(least), f"id {kind}, start int, n int")
    )
    cut = repeats.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("start", "n"))).alias("cut"))
    whole = texts.where("id is null").select("id", "text", F.lit(None).cast(cut.schema["cut"].dataType).alias("cut"))
    return placed.join(cut, "id", "left").select("id", "text", "cut").union(whole).withColumnRenamed("id", id_col).mapInArrow(
        _cut(least), f"`{id_col}` {kind}, kept binary, removed array<int>")
