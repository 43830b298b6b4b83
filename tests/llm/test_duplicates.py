"""Exact and near duplicates against brute force."""

import hashlib
from collections import defaultdict

import numpy as np
import xxhash

from bracketeer.llm import golay
from bracketeer.llm.components import connected_components
from bracketeer.llm.exact import exact_copies
from bracketeer.llm.simhash import _keys, fingerprint_links, near_copies, simhash


def test_exact_copies_match_grouping_by_text(odd_docs, no_docs):
    rows = odd_docs.select("doc_id", "text").collect()
    groups = defaultdict(list)
    for doc, text in rows:
        groups[hashlib.sha256((text or "").encode()).digest()].append(doc)
    want = {d: (max(g), len(g), d == max(g)) for g in groups.values() for d in g}
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_copies(odd_docs).collect()}
    assert got == want
    assert exact_copies(no_docs).count() == 0


def test_a_row_repeated_with_its_id_is_kept_once(spark):
    docs = spark.createDataFrame([(7, "same"), (7, "same"), (None, "same"), (None, "other")], "doc_id long, text string")
    got = exact_copies(docs).collect()
    assert sorted((r.keep_id or 0, r.group_size, r.kept) for r in got) == [(0, 1, True), (7, 3, False), (7, 3, False), (7, 3, True)]


def test_other_columns_stay_with_their_row(spark):
    """One id with two texts, and rows without an id."""
    rows = [(1, "a", "x"), (1, "b", "y"), (2, "a", "z"), (None, "b", "v"), (None, "c", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, size string")
    got = {(r.doc_id, r.size): (r.keep_id, r.group_size, r.kept) for r in exact_copies(docs, also=["size"]).collect()}
    assert got == {(1, "x"): (2, 2, False), (2, "z"): (2, 2, True), (1, "y"): (1, 2, True), (None, "v"): (1, 2, False), (None, None): (None, 1, True)}


def test_golay_keys_meet_for_every_word_one_bit_away():
    rng = np.random.default_rng(1)
    words = rng.integers(0, 1 << 23, 3000)
    for bit in range(23):
        assert (golay.near(words) == golay.homes(words ^ (1 << bit))[:, None]).any(axis=1).all()
    assert (golay.near(words)[:, 0] == golay.homes(words)).all()


def plain_simhash(text: str) -> int:
    table = {i: i + 32 for i in range(65, 91)}
    words = text.translate(table).translate({9: 32, 10: 32, 11: 32, 12: 32, 13: 32}).split(" ")
    words = [w for w in words if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_counts_every_shingle(odd_texts):
    for text in odd_texts:
        assert simhash(text or "") % (1 << 64) == plain_simhash(text or "")


def brute_components(prints: dict[int, int]) -> dict[int, int]:
    root = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3 and root[b] > root[a]:
                    root[b], changed = root[a], True
    return root


def test_links_hold_every_pair_within_three_bits(spark):
    rng = np.random.default_rng(2)
    prints = {int(x) for x in rng.integers(-2**63, 2**63 - 1, 60)}
    for p in list(prints):
        for n in (1, 2, 3, 4):
            mask = sum(1 << int(b) for b in rng.choice(64, n, replace=False))
            prints.add(int(np.uint64((p ^ mask) % 2**64).view(np.int64)))
    nodes = dict(enumerate(sorted(prints)))
    frame = spark.createDataFrame([(k, v) for k, v in nodes.items()], "node long, print long").repartition(3)
    want = {(a, b) for a in nodes for b in nodes if a < b and ((nodes[a] ^ nodes[b]) % 2**64).bit_count() <= 3}
    assert {tuple(sorted(r)) for r in fingerprint_links(frame).collect()} == want
    assert len(want) >= 180


def test_unrelated_fingerprints_seldom_share_a_key():
    def meetings(n: int) -> int:
        prints = np.random.default_rng(3).integers(-2**63, 2**63 - 1, n)
        left, right = (np.concatenate([k[k >= 0] for k in _keys(prints, side)]) for side in (0, 1))
        keys, times = np.unique(left, return_counts=True)
        at = np.searchsorted(keys, right).clip(max=len(keys) - 1)
        of_others = times[at][keys[at] == right].sum() - 7 * n  # every fingerprint meets itself under each kind of key
        return int(of_others)

    assert 0 <= meetings(20_000) < 200 and 0 <= meetings(80_000) < 1600


def test_near_copies_match_brute_force(odd_docs, no_docs):
    got = {r.doc_id: r for r in near_copies(odd_docs).collect()}
    prints = {d: r.fingerprint % 2**64 for d, r in got.items()}
    assert {d: r.component_id for d, r in got.items()} == brute_components(prints)
    assert near_copies(no_docs).count() == 0


def test_components_of_chains_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(203, 201), (201, 202), (202, 203)]
    links += [(5, 5), (None, 5), (1, 2), (2, 1)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 130)} | {201: 201, 202: 201, 203: 201}
