"""Toxicity by comparing two Kneser-Ney language models, one of toxic and one of ordinary texts.

The models give a likelihood to every six bytes in a row of a lower-cased
text.  Each class counts its own occurrences less a discount; what the
discount frees goes to the last five bytes, by how many different bytes stand
before them in all texts together.  These backoff counts are shared, so an
expression too rare to tell anything gets nearly the same likelihood from
either model, and one never seen gets the same.

Toxic words are few among many ordinary ones.  So the two log-likelihoods are
compared word by word, divided by the word's length.  The ratio of a stretch of
text is the mean over its most toxic words: two, and one more for every 800
bytes.  A text's ratio is that of its worst stretch of 2,000 bytes, so a toxic
passage counts the same in a text of any length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bracketeer.llm.bitmaps import bitmap, mark
from bracketeer.llm.texts import map_batches
from bracketeer.session import checkpoint_root

ORDER = 6
DISCOUNT = 0.75
BUCKETS = 2_097_143  # a prime; bounds the tables that are sent to every task
MOST_CALIBRATION = 20_000
STRETCH = 2000  # bytes
BYTES_A_WORD, LEAST_WORD = 800, 4  # length per word that counts; bytes, with the space, of the shortest


def grams(text: str) -> np.ndarray:
    """For each byte of the lower-cased text, a long of it and the five before it; spaces stand before the text."""
    raw = np.frombuffer(b" " * (ORDER - 1) + text.lower().encode("utf-8", "surrogatepass"), np.uint8).astype(np.int64)
    found = np.zeros(len(raw) - ORDER + 1, dtype=np.int64)
    for i in range(ORDER):
        found = found << 8 | raw[i:i + len(found)]
    return found


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of grams by label, summed up within the task."""
    held: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def add(label: int, key: np.ndarray, n: np.ndarray) -> None:
        old = held.get(label, (key[:0], n[:0]))
        unique, at = np.unique(np.concatenate([old[0], key]), return_inverse=True)
        held[label] = unique, np.bincount(at, np.concatenate([old[1], n]), len(unique)).astype(np.int64)

    for batch in batches:
        for label in (0, 1):
            waiting, size = [], 0
            for text, own in zip(batch.column(0), batch.column(1)):
                if own.as_py() == label:
                    waiting.append(grams(text.as_py()))
                    size += len(waiting[-1])
                if size > 1 << 21:
                    add(label, *np.unique(np.concatenate(waiting), return_counts=True))
                    waiting, size = [], 0
            if waiting:
                add(label, *np.unique(np.concatenate(waiting), return_counts=True))
    for label, (key, n) in held.items():
        for at in range(0, len(key), 1 << 16):
            part = slice(at, at + (1 << 16))
            yield pa.RecordBatch.from_arrays([pa.array(key[part]), pa.array(np.full(len(key[part]), label, np.int32)), pa.array(n[part])],
                                             names=["gram", "label", "n"])


def log_ratios(texts: DataFrame) -> DataFrame:
    """Each seen ``gram``, the log of its toxic over its ordinary likelihood (``ratio``), and its count ``n``.

    ``texts`` has ``text`` and ``label`` (1 for toxic).  Without texts of both
    kinds every ratio is 0.
    """
    counted = texts.select(F.coalesce("text", F.lit("")).alias("text"), F.col("label").cast("int")).where("label in (0, 1)")
    seen = (
        counted.mapInArrow(_count, "gram long, label int, n long").groupBy("gram")
        .agg(*(F.sum(F.when(F.col("label") == c, F.col("n")).otherwise(0)).alias(f"n{c}") for c in (0, 1)))
        .withColumn("rest", F.col("gram").bitwiseAND(F.lit((1 << 8 * ORDER - 8) - 1))).checkpoint()
    )
    backoff = seen.groupBy("rest").agg(F.count(F.lit(1)).alias("before"))
    sizes = [x or 0 for x in seen.agg(F.sum("n0"), F.sum("n1")).first()]
    if not all(sizes):
        return seen.select("gram", F.lit(0.0).alias("ratio"), (F.col("n0") + F.col("n1")).alias("n"))
    ordinary, toxic = (F.greatest(F.col(f"n{c}") - DISCOUNT, F.lit(0.0)) * (sum(sizes) / sizes[c]) + DISCOUNT * F.col("before")
                       for c in (0, 1))
    return seen.join(backoff, "rest").select("gram", F.ln(toxic / ordinary).alias("ratio"), (F.col("n0") + F.col("n1")).alias("n"))


def _table(ratios: DataFrame) -> np.ndarray:
    """The ratios by bucket of their gram, 0 where there is none; grams that share a bucket count by their frequency."""
    found = ratios.groupBy((F.col("gram") % BUCKETS).cast("int").alias("at")).agg(
        (F.sum(F.col("ratio") * F.col("n")) / F.sum("n")).cast("float").alias("ratio")).toArrow()
    table = np.zeros(BUCKETS, dtype=np.float32)
    table[found["at"].to_numpy()] = found["ratio"].to_numpy()
    return table


def _top(ratios: np.ndarray, most: int) -> float:
    """The mean of the highest ratios."""
    return float(ratios.mean() if len(ratios) <= most else np.partition(ratios, len(ratios) - most)[-most:].mean())


@dataclass
class RatioModel:
    """The table of ratios, and the line that turns a text's ratio into log-odds."""

    table: np.ndarray
    slope: float = 1.0
    base: float = 0.0

    def ratio(self, text: str) -> float:
        """The ratio of the text's worst stretch; 0 for a text without words."""
        found = grams(text)
        word = np.cumsum((found & 255) <= 32)
        length = np.bincount(word)
        ends = np.cumsum(length)[length >= LEAST_WORD]
        ratios = (np.bincount(word, self.table[found % BUCKETS]) / np.maximum(length, 1))[length >= LEAST_WORD]
        if not len(ratios):
            return 0.0
        starts = range(0, max(1, len(found) - STRETCH // 2), STRETCH // 2)  # each stretch overlaps half of the next
        edges = np.searchsorted(ends, [(at, at + STRETCH) for at in starts], "right").tolist()
        return max(_top(ratios[a:b], 2 + min(STRETCH, len(found) - at) // BYTES_A_WORD) for at, (a, b) in zip(starts, edges) if a < b)


def _line(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and base of a lightly penalised logistic regression on one variable, by Newton's method."""
    if not len(x):
        return 1.0, 0.0
    scale = x.std() or 1.0
    design, w = np.column_stack([x / scale, np.ones(len(x))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        w += np.linalg.solve(design.T @ (design * (p * (1 - p))[:, None]) + 0.05 * np.eye(2), design.T @ (y - p) - 0.05 * w)
    return float(w[0] / scale), float(w[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> RatioModel:
    """Fit both models to all labelled texts but a tenth, and the line to that tenth.

    ``labels`` has ``id_col`` and ``label`` (1 for toxic; rows with null are
    left out).  The tenth is chosen by a hash of the id, and at most 20,000 of
    it are used.
    """
    checkpoint_root(docs.sparkSession)
    labels = labels.where(F.col("label").isNotNull()).select(id_col, "label")
    for_line = F.pmod(F.xxhash64(id_col), F.lit(10)) == 0
    texts = mark(docs.select(id_col, F.col(text_col).alias("text")), id_col, bitmap(labels.select(F.col(id_col).alias("key"))),
                 "labelled").where("labelled").drop("labelled")  # so that few other texts are shuffled
    model = RatioModel(_table(log_ratios(texts.join(labels.where(~for_line), id_col))))
    few = labels.where(for_line).orderBy(F.xxhash64(id_col), id_col).limit(MOST_CALIBRATION)
    rows = texts.join(F.broadcast(few), id_col).select(F.struct(id_col, "label").alias("row"), "text")
    found = _ratios(rows, model, "row", "text").select("row.label", "ratio").toPandas()
    model.slope, model.base = _line(found["ratio"].to_numpy(float), found["label"].to_numpy(float))
    return model


def _ratios(docs: DataFrame, model: RatioModel, id_col: str, text_col: str) -> DataFrame:
    sent = docs.sparkSession.sparkContext.broadcast(model.table)

    def make() -> Callable[[list[str]], tuple]:
        own = RatioModel(sent.value)
        return lambda batch: ([own.ratio(text) for text in batch],)

    return map_batches(docs, id_col, text_col, make, "ratio double")


def score_toxicity(docs: DataFrame, model: RatioModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``score``, the probability that it is toxic, of every row's whole text."""
    odds = F.col("ratio") * model.slope + model.base
    return _ratios(docs, model, id_col, text_col).select(id_col, (1 / (1 + F.exp(-odds))).alias("score"))
