"""Archives written and read back."""

import hashlib
import struct

import pytest
import zstandard

from bracketeer.llm.warc import DICTIONARY_FRAME, parse_record, read_archives, write_archives


def pages_of(spark, texts):
    rows = [(i, None if i % 5 == 0 else f"http://x/{i}\r\n y", t, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "page_id long, url string, html string, digest string")


def test_every_page_comes_back_once(spark, odd_texts, tmp_path):
    texts = [*odd_texts, "é" * 500, "é" * 500, "e" * 999, "e" * 999, *(f"page {i} " * 30 for i in range(700))]
    write_archives(pages_of(spark, texts).repartition(3), str(tmp_path / "a"), "page_id", "url", "html")
    got = {int(r.record_id): r for r in read_archives(spark, str(tmp_path / "a")).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        payload = (text or "").encode()
        last = max(j for j, t in enumerate(texts) if (t or "").encode() == payload)
        first = str(last) if len(payload) >= 1000 and last != i else None
        r = got[i]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (r.refers_to, r.record_type, r.problem) == (first, "revisit" if first else "response", None)
        assert r.payload is None if first else bytes(r.payload) == payload


def test_full_archives_are_followed_by_new_ones(spark, tmp_path):
    texts = [f"{i} " * 900 + str(i * 7919) for i in range(3000)]
    write_archives(pages_of(spark, texts).repartition(2), str(tmp_path / "a"), "page_id", "url", "html", most_bytes=40_000)
    sizes = [f.stat().st_size for f in (tmp_path / "a").rglob("part-*")]
    assert len(sizes) > 6 and max(sizes) < 80_000
    got = read_archives(spark, str(tmp_path / "a")).collect()
    assert sorted((int(r.record_id), bytes(r.payload).decode(), r.problem) for r in got) == [(i, t, None) for i, t in enumerate(texts)]


def test_pages_without_an_id_and_repeated_rows(spark, tmp_path):
    long = "x" * 1000
    pages = spark.createDataFrame([(None, "u", long), (3, "u", long), (3, "u", long), (1, "u", long), (None, "u", "short")], "page_id long, url string, html string")
    write_archives(pages, str(tmp_path / "a"), "page_id", "url", "html")
    got = [(r.record_id, r.record_type, r.refers_to) for r in read_archives(spark, str(tmp_path / "a")).collect()]
    assert sorted(got, key=str) == sorted([(None, "revisit", "3"), ("3", "response", None), ("3", "response", None), ("1", "revisit", "3"),
                                           (None, "response", None)], key=str)


def test_no_pages_make_no_records(spark, tmp_path):
    write_archives(pages_of(spark, ["x"]).where("false"), str(tmp_path / "a"), "page_id", "url", "html")
    assert read_archives(spark, str(tmp_path / "a")).count() == 0


RECORD = (b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:7>\r\nWARC-Date: 2024-01-01T00:00:00Z\r\n"
          b"WARC-Payload-Digest: sha1:aaf4c61ddcc5e8a2dabede0f3b482cd9aea9434d\r\nContent-Length: 43\r\n\r\n"
          b"HTTP/1.1 200 OK\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n")


@pytest.mark.parametrize("old, new, problem", [
    (b"", b"", None), (b"WARC/1.1", b"HTTP/1.1", "no WARC version"), (b"WARC-Date", b"Date", "no warc-date"),
    (b"Length: 43", b"Length: 44", "the block's length is not its content-length"),
    (b"Length: 5", b"Length: 6", "the payload's length is not the HTTP content-length"),
    (b"hello", b"jello", "the payload does not match its digest")])
def test_damage_is_named(old, new, problem):
    record = RECORD.replace(b"Content-Length: 43", b"Content-Length: %d" % (len(RECORD.split(b"\r\n\r\n", 1)[1]) - 4))
    old = old.replace(b"43", b"%d" % (len(RECORD.split(b"\r\n\r\n", 1)[1]) - 4))
    assert parse_record(record.replace(old, new, 1) if old else record)[-1] == problem


def test_archives_of_other_writers(spark, tmp_path):
    """Frames without a stated size, a dictionary that is compressed itself, and none at all."""
    length = len(RECORD.split(b"\r\n\r\n", 1)[1]) - 4
    record = RECORD.replace(b"Content-Length: 43", b"Content-Length: %d" % length)
    dictionary = zstandard.ZstdCompressionDict(record * 3)
    held = zstandard.ZstdCompressor().compress(dictionary.as_bytes())
    pack = zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False)
    (tmp_path / "a.warc.zst").write_bytes(struct.pack("<II", DICTIONARY_FRAME, len(held)) + held + pack.compress(record) * 2)
    (tmp_path / "b.warc.zst").write_bytes(zstandard.ZstdCompressor().compress(record))
    assert [r.problem for r in read_archives(spark, str(tmp_path)).collect()] == [None] * 3
    (tmp_path / "c.warc.zst").write_bytes(zstandard.ZstdCompressor().compress(record)[:-5])
    with pytest.raises(Exception, match="ends inside a frame"):
        read_archives(spark, str(tmp_path)).collect()
