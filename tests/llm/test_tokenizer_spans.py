"""Aligned tokens against whole-text encodings compared token by token."""

import hashlib
import os
import tracemalloc
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from bracketeer.llm import tokenizer_spans
from bracketeer.llm.tokenizer_spans import align_tokens, byte_letters, read_vocabularies


@pytest.fixture(scope="module")
def plainly_aligned():
    """All columns for a list of texts, from each whole text's two encodings and nested loops over their tokens."""
    folder, letters = os.environ["TOKENIZER_DIR"], byte_letters()
    a = Tokenizer.from_file(os.path.join(folder, tokenizer_spans.BYTE_FILE))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, tokenizer_spans.PIECE_FILE))

    def spans(tokens):
        ends, out = 0, []
        for i, raw in tokens:
            out.append((i, ends, ends + len(raw)))
            ends += len(raw)
        return out

    def of(texts):
        links, rows = [], []
        for text in texts:
            first = [(t, bytes(letters[c] for c in a.id_to_token(t))) for t in a.encode(" " + (text or ""), add_special_tokens=False).ids]
            second = [(t, bytes([int(b.id_to_piece(t)[3:5], 16)]) if b.is_byte(t) else b.id_to_piece(t).replace("▁", " ").encode())
                      for t in b.encode(text or "")]
            whole = (" " + (text or "")).encode()
            if not text or b"".join(x for _, x in first) != whole or b"".join(x for _, x in second) != whole:
                first = second = []
            first, second = spans(first), spans(second)
            links.append([(x[0], y[0]) for x in first for y in second if x[1] < y[2] and y[1] < x[2]])
            both = sorted({x[2] for x in first} & {y[2] for y in second})
            groups = ["|".join(",".join(str(t) for t, s, e in side if start <= s < end) for side in (first, second))
                      for start, end in zip([0, *both], both)]
            rows.append((len(first), len(second), len(both), len(links[-1]), hashlib.sha256(";".join(groups).encode()).hexdigest() if both else ""))
        counts = Counter(pair for own in links for pair in own)
        best = {}
        for (_, second), n in counts.items():
            best[second] = max(best.get(second, 0), n)
        return [(*row[:4], sum(counts[p] == best[p[1]] for p in own), sum(counts[p] for p in own), row[4]) for row, own in zip(rows, links)]

    return of


def check(spark, texts, plainly_aligned):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = {r[0]: tuple(r[1:]) for r in align_tokens(docs, read_vocabularies()).collect()}
    assert found == dict(enumerate(plainly_aligned(texts)))


def test_odd_texts(spark, odd_texts, plainly_aligned):
    short = [t if t is None else t[:1500] for t in odd_texts]
    check(spark, [*short, "<|endoftext|> </s> <s>", " leading", "trailing ", "a  b", "ж龘 é🙂🙂 x", "has ▁ in it", "it's, they'll!", "\n\n a\tb", "<0x41>"], plainly_aligned)


def test_documents(spark, small_dir, plainly_aligned):
    texts = [r[0] for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("text").collect()]
    check(spark, [t for t in texts if t and len(t) < 3000], plainly_aligned)


def test_small_blocks_give_the_same_counts(spark, small_dir, monkeypatch):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").limit(60)
    whole = sorted(align_tokens(docs, read_vocabularies()).collect())
    monkeypatch.setattr(tokenizer_spans, "BLOCK_CHARS", 5000)
    monkeypatch.setattr(tokenizer_spans, "MOST_KNOWN", 300)
    assert sorted(align_tokens(docs, read_vocabularies()).collect()) == whole


def test_tasks_grow_in_number_with_the_blocks(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"some words and number {i}") for i in range(60)], "doc_id long, text string").coalesce(1)
    monkeypatch.setattr(tokenizer_spans, "BLOCK_CHARS", 10)  # a block for each text
    found = align_tokens(docs, read_vocabularies())
    assert found.rdd.getNumPartitions() == 60
    assert found.count() == 60


def test_no_documents(no_docs):
    assert align_tokens(no_docs, read_vocabularies()).collect() == []


def test_known_stretches_take_little_memory():
    known = tokenizer_spans.Stretches(tokenizer_spans.Aligner(*read_vocabularies()))
    stretches = " ".join(f"qx{i * 7919:x}zj{i * 104729:x}" for i in range(20_000))  # invented words of many tokens
    known.of("some words")
    tracemalloc.start()
    try:
        known.of(stretches)
        used, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert used / len(known) < 600
