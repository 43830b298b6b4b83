"""Phrase collocations: short phrases whose words stand together more often than their parts would by chance.

Phrases are counted in a trie of word ids with hash containers below it.  A
container that grows large bursts into one per next word.  When a task holds
many phrases, whole subtrees leave it as sorted runs, and Spark merges the
runs of all tasks phrase by phrase.  So a task's memory has a bound, and a
phrase that is very common costs a few rows a task.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bracketeer.session import checkpoint_root

MOST_WORDS = 3
BITS = 21  # of a word id; three of them fill a key
WORD_IDS = 1 << BITS
KEY_BITS = MOST_WORDS * BITS
NEXT = {KEY_BITS: 2 * BITS + 7, 2 * BITS + 7: 2 * BITS}  # a node of 128 first words comes first, then one of a single word
BURST, MOST_HELD = 1 << 14, 1_500_000  # phrases in a container, and in a task
WORDS_AT_ONCE, ROWS_AT_ONCE, BYTES_AT_ONCE = 1 << 19, 1 << 16, 1 << 21
BREAKS = bytes.maketrans(b",;:!?\n\x0b\x0c\r", b"." * 9)


class _Words(dict):
    """Gives every new word the next id; 0 stands for the end of a piece."""

    def __init__(self) -> None:
        super().__init__({".": 0})

    def __missing__(self, word: str) -> int:
        self[word] = at = len(self)
        return at


class PhraseTrie:
    """Counts of phrases, given as keys of up to three word ids with the first one highest.

    A node of the trie is the upper part of a key and holds one container.
    Containers that grow large burst into smaller ones.
    """

    def __init__(self) -> None:
        self.held: defaultdict[tuple[int, int], Counter] = defaultdict(Counter)  # by the bits below the node, and its value
        self.burst: set[tuple[int, int]] = set()
        self.size = 0

    def add(self, keys: np.ndarray) -> None:
        """Count one occurrence of each key."""
        self._add(np.sort(keys), KEY_BITS, 0)

    def _add(self, keys: np.ndarray, low: int, node: int) -> None:
        if (low, node) in self.burst:
            values = keys >> NEXT[low]
            edges = [0, *(np.flatnonzero(np.diff(values)) + 1).tolist(), len(keys)]
            for start, end in zip(edges, edges[1:]):
                self._add(keys[start:end], NEXT[low], int(values[start]))
            return
        held = self.held[low, node]
        before = len(held)
        held.update(keys.tolist())
        self.size += len(held) - before
        if len(held) > BURST and low in NEXT:
            self.burst.add((low, node))
            for key, n in self.held.pop((low, node)).items():
                self.held[NEXT[low], key >> NEXT[low]][key] = n

    def spill(self, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Take out the largest containers until at most ``most`` phrases are left; their keys, in order within each, and the counts."""
        keys, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for at in sorted(self.held, key=lambda at: -len(self.held[at])):
            if self.size <= most:
                break
            out = self.held.pop(at)
            self.size -= len(out)
            own = np.fromiter(out, np.int64, len(out))
            order = np.argsort(own)
            keys.append(own[order])
            counts.append(np.fromiter(out.values(), np.int64, len(out))[order])
        return np.concatenate(keys), np.concatenate(counts)


def _phrases(ids: np.ndarray, own: int) -> np.ndarray:
    """The keys of all phrases that start at one of the first ``own`` word ids and don't cross an id of 0."""
    padded = np.concatenate([ids, np.zeros(MOST_WORDS, np.int64)])
    first, second, third = (padded[i:own + i] for i in range(MOST_WORDS))
    two = (first > 0) & (second > 0)
    three = two & (third > 0)
    return np.concatenate([first[first > 0] << 2 * BITS, (first << 2 * BITS | second << BITS)[two],
                           (first << 2 * BITS | second << BITS | third)[three]])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted runs of lang, phrase and count.  The empty phrase occurs once a word."""
    words, tries, waiting, sizes, totals = _Words(), defaultdict(PhraseTrie), defaultdict(list), Counter(), Counter()

    def rows(lang: str, phrases: pa.Array, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), phrases, pa.array(n, pa.int64())], names=["lang", "phrase", "n"])

    def spill(most: int) -> Iterator[pa.RecordBatch]:
        names = pa.array(list(words), pa.string())
        for lang, trie in tries.items():
            keys, n = trie.spill(most // len(tries))
            for at in range(0, len(keys), ROWS_AT_ONCE):
                part = keys[at:at + ROWS_AT_ONCE]
                ids = [part >> shift & WORD_IDS - 1 for shift in (2 * BITS, BITS, 0)]
                parts = [names.take(pa.array(i, mask=i == 0)) for i in ids]
                yield rows(lang, pc.binary_join_element_wise(*parts, " ", null_handling="skip"), n[at:at + ROWS_AT_ONCE])

    def count(lang: str) -> Iterator[pa.RecordBatch]:
        nonlocal words
        found = pc.ascii_split_whitespace(pa.array(waiting.pop(lang), pa.binary()).cast(pa.string())).flatten()
        sizes[lang] = 0
        for at in range(0, len(found), WORDS_AT_ONCE):
            part = found.slice(at, WORDS_AT_ONCE + MOST_WORDS - 1).dictionary_encode()
            known = np.fromiter(map(words.__getitem__, part.dictionary.to_pylist()), np.int64, len(part.dictionary))
            ids, own = known[part.indices.to_numpy()], min(len(part), WORDS_AT_ONCE)
            totals[lang] += np.count_nonzero(ids[:own])
            tries[lang].add(_phrases(ids, own))
            if len(words) > WORD_IDS // 2:  # a key has no room for more ids
                yield from spill(0)
                words = _Words()
            elif sum(trie.size for trie in tries.values()) > MOST_HELD:
                yield from spill(MOST_HELD // 2)

    for batch in batches:
        for lang, text in zip(*batch.columns):
            lang, text = lang.as_py(), b". %b ." % text.as_py().lower().translate(BREAKS).replace(b".", b" . ").strip()
            waiting[lang].append(text)
            sizes[lang] += len(text)
            if sizes[lang] > BYTES_AT_ONCE:
                yield from count(lang)
    for lang in list(waiting):
        yield from count(lang)
    yield from spill(0)
    for lang, n in totals.items():
        yield rows(lang, pa.array([""]), np.array([n]))


def phrase_counts(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """``lang``, ``phrase`` and ``n``, its occurrences in the texts of that language, for phrases of one to three words.

    A-Z count as lower case.  Words stand between blanks; phrases end at
    punctuation and line ends.  The phrase "" has the number of all words.
    Null texts are empty, and texts without a language have the language "und".
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")), F.coalesce(F.col(text_col), F.lit("")).cast("binary"))
    runs = texts.mapInArrow(_runs, "lang string, phrase string, n long")  # summed up by task, so that Spark need not do it again
    return runs.repartition("lang", "phrase").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def collocations(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", least: int = 10, inside: float = 0.5) -> DataFrame:
    """Phrases of two or three words that occur ``least`` times, with their score, a million times a² / (l·r).

    ``a`` counts the phrase, ``l`` and ``r`` its two parts where it is cut, and
    ``n`` all words of its language.  Of the two cuts of a longer phrase the one
    with the lower score counts.  A phrase is left out if a longer one, which
    occurs at least ``inside`` times as often, holds it.  Without texts there
    are no rows.  Equal rows count as often as they occur.
    """
    checkpoint_root(docs.sparkSession)
    counts = phrase_counts(docs, lang_col, text_col).where(F.col("n") >= least).checkpoint()
    words = F.split("phrase", " ")
    found = counts.withColumn("words", words).where(F.size("words") > 1)
    part = lambda name, column: counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(column))
    cuts = found.select("lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", F.array_join(F.slice("words", 1, F.col("k")), " ").alias("left"),
        F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ").alias("right"))
    exact = lambda name: F.col(name).cast("decimal(19,0)")
    score = F.call_function("div", (exact("a") * exact("a")).cast("decimal(31,0)") * F.lit(1_000_000).cast("decimal(7,0)"), exact("l") * exact("r"))
    scored = (
        cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    )
    longer = found.where(F.size("words") > 2).select("lang", F.explode(F.array(
        F.array_join(F.slice("words", 1, 2), " "), F.array_join(F.slice("words", 2, 2), " "))).alias("phrase"), F.col("n").alias("around"))
    hidden = longer.groupBy("lang", "phrase").agg(F.max("around").alias("around"))
    return (
        scored.join(hidden, ["lang", "phrase"], "left").where(F.coalesce(F.col("around") < F.col("a") * inside, F.lit(True)))
        .join(counts.where("phrase = ''").select("lang", F.col("n").alias("total")), "lang")
        .select("lang", "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")
    )


def strongest(found: DataFrame, most: int) -> DataFrame:
    """The first ``most`` collocations of each language with their ``rank``, by score, count and phrase.

    Each of many groups of phrases gives its own first ones, so no task sorts a whole language.
    """
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    groups = int(found.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    some = found.withColumn("_group", F.pmod(F.hash("phrase"), F.lit(groups)))
    first = some.withColumn("_at", F.row_number().over(Window.partitionBy("lang", "_group").orderBy(*order))).where(F.col("_at") <= most)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= most)
    return ranked.select("lang", "rank", *(c for c in found.columns if c != "lang"))
