"""The tree of halves against encoding whole texts."""

import base64
import hashlib

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings, strategies as st

from bracketeer.llm.bpe import SPLIT, TreeTokenizer, read_ranks, tokenize


@pytest.fixture(scope="module")
def whole():
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, read_ranks().splitlines())}
    return tiktoken.Encoding("whole", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


SMALL = TreeTokenizer(read_ranks(), leaf=5, window=2)


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet=st.one_of(st.sampled_from(" \n\t'abstlve12!?.　\x85\x1cé"), st.characters(codec="utf-8")), max_size=60))
def test_halves_give_the_tokens_of_the_whole(whole, text):
    ids = SMALL.encode(text)
    assert ids == whole.encode_ordinary(text)
    assert SMALL.decode(ids) == text.encode()


def test_every_row_round_trips(whole, odd_docs, no_docs):
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    rows = tokenize(odd_docs, read_ranks(), decode=True).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = whole.encode_ordinary(texts[r.doc_id])
        assert np.frombuffer(r.ids, "<u4").tolist() == want and r.n_tokens == len(want)
        assert hashlib.sha256(r.decoded).digest() == hashlib.sha256(texts[r.doc_id].encode()).digest()
    assert tokenize(no_docs, read_ranks()).count() == 0
