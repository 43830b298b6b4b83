"""Shared passages against a plain search for common lines."""

import random
from difflib import SequenceMatcher

from invented_prose import prose

from bracketeer.llm.line_alignment import common_lines, patience_matches, remove_shared_passages


def test_matches_are_common_and_rising():
    rng = random.Random(1)
    for _ in range(300):
        a, b = ([rng.randrange(8) for _ in range(rng.randrange(15))] for _ in range(2))
        found = patience_matches(a, b)
        assert all(a[i] == b[j] for i, j in found)
        assert all(p[0] < q[0] and p[1] < q[1] for p, q in zip(found, found[1:]))
        assert bool(found) == bool(set(a) & set(b))
    a = list(range(50))
    assert len(patience_matches(a, a[:20] + [99] + a[25:])) == sum(m.size for m in SequenceMatcher(None, a, a[:20] + [99] + a[25:]).get_matching_blocks())


def test_blocks_are_found_in_any_order():
    early, words = [1, 2, 3, 4, 5, 6], [30] * 7
    assert common_lines(early, [5, 6, 9, 1, 2, 3, 8], words) == [0, 1, 3, 4, 5]
    assert common_lines(early, [1, 9, 2, 9, 3, 9, 4], words) == []


def test_short_lines_do_not_displace_a_passage():
    u, p, v, x, w, q, r, s = range(1, 9)
    assert common_lines([u, p, v, x, w], [q, x, r, p, s], [5, 3, 5, 60, 5]) == [3]


def test_passages_may_start_and_end_inside_lines(spark):
    words = [f"w{i}" for i in range(90)]
    shared, other = " ".join(words[20:70]), " ".join(words[20:69])
    texts = {1: " ".join(words[20:50]) + " but else", 2: " ".join(words[:40]) + "\n" + " ".join(words[40:]), 3: f"a line {shared} goes on\nend",
             4: f"too short {other} ends"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: (r.text, r.removed) for r in remove_shared_passages(docs).collect()}
    assert got == {k: (v, 0) for k, v in texts.items()} | {3: ("a line goes on\nend", 1)}


def test_the_first_copy_of_each_passage_stays(spark):
    long, parts, short = prose(70, 1), "\n".join(prose(20, s) for s in (2, 3, 4)), prose(12, 5)
    texts = {1: f"{short}\n{long}", 2: f"own words\n{long}\nmore", 3: f"{parts}\n{short}", 4: f"{short}\nx\n{parts}\n{long}\ny",
             5: f"{short}\n{long}", 6: None, 7: "", 8: short, 9: short, 10: "\n" * 5000 + parts}
    want = texts | {2: "own words\nmore", 4: f"{short}\nx\ny", 5: "", 10: "\n" * 4999}
    docs = spark.createDataFrame([(k, v, [0]) for k, v in texts.items()] + [(None, long, [0])], "doc_id long, text string, cut array<int>")
    got = {r.doc_id: r.text for r in remove_shared_passages(docs.repartition(3)).collect()}
    assert got == want | {None: long}
    assert remove_shared_passages(docs.where("false")).count() == 0


def test_documents_match_a_plain_search(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text")
    seen, want = set(), {}
    for key, text in sorted(map(tuple, docs.collect())):
        words = (text or "").split()
        runs = [tuple(words[i:i + 50]) for i in range(len(words) - 49)]
        gone = {j for i, run in enumerate(runs) if run in seen for j in range(i, i + 50)}
        want[key] = [w for i, w in enumerate(words) if i not in gone]
        seen.update(runs)
    assert {r.doc_id: (r.text or "").split() for r in remove_shared_passages(docs).collect()} == want
