import gzip
import hashlib

from firmgraph.llm import warc

SHARED = "<p>" + "the same page " * 20


def _rows():
    rows = [(i, f"http://a/{i}", f"<html>{i}" + f" word{i * 7919 % 1000}" * (i % 90), "x") for i in range(400)]
    rows += [(900 - i, "http://b", SHARED, "x") for i in range(30)]
    return rows + [(1000, None, None, None), (1001, "http://bad\r\nurl", "", None), (1002, "u", "small", None),
                   (1003, "u", "small", None), (None, "u", SHARED, None), (1004, "u", "é" * 50, None),
                   (1005, "u", "é" * 50, None), (1006, "u", "x" * 99, None), (1007, "u", "x" * 99, None),
                   (1008, "u", "\x1f\x0b\x08" * 100_000, None), (880, "http://b", SHARED, "again")]


def _expected(rows):
    first = {}
    for i, _, html, _ in rows:
        if i is not None and len((html or "").encode()) >= 100:
            first[html] = min(i, first.get(html, i))
    for i, _, html, _ in rows:
        data = (html or "").encode()
        refers = first.get(html) if i is not None and first.get(html) != i else None
        yield (i and str(i) or ("0" if i == 0 else None), "revisit" if refers is not None else "response",
               None if refers is None else str(refers), len(data), hashlib.sha256(data).hexdigest(),
               None if refers is not None else data)


def test_round_trip_with_small_splits(spark, tmp_path):
    rows = _rows()
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string").repartition(3)
    archives = warc.write_archives(pages, f"file:{tmp_path}/archives")
    want = sorted(_expected(rows), key=str)
    for split in (700, 50_000, warc.SPLIT_BYTES):
        got = [(r.record_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest,
                None if r.payload is None else bytes(r.payload))
               for r in warc.read_archives(archives, split_bytes=split).collect()]
        assert sorted(got, key=str) == want


def test_archives_are_plain_gzip(spark, tmp_path):
    pages = spark.createDataFrame([(1, "http://a/", "one"), (2, "http://a/", "two")], "page_id long, url string, html string")
    files = warc.write_archives(pages.coalesce(1), f"file://{tmp_path}").collect()
    text = gzip.open(files[0].archive.removeprefix("file://")).read().decode()
    assert text.count("WARC/1.1\r\n") == 2 and text.endswith("two\r\n\r\n")


def test_magic_inside_a_record_is_no_record(spark, tmp_path):
    stored = gzip.compress(b"WARC/1.1\r\nWARC-Type: warcinfo\r\nContent-Length: 3\r\n\r\n" + warc.MAGIC * 500, 0)
    page = gzip.compress(warc._record("5", "http://a/", b"text", "", None, "2020-01-01T00:00:00Z"))
    (tmp_path / "other.warc.gz").write_bytes(stored + page)
    archives = spark.createDataFrame([(f"file://{tmp_path}/other.warc.gz", len(stored + page))], "archive string, bytes long")
    for split in (97, 10_000):
        assert [r.record_id for r in warc.read_archives(archives, split_bytes=split).collect()] == ["5"]


def test_empty_table(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_archives(warc.write_archives(pages, f"file://{tmp_path}/none")).count() == 0


def test_headers_without_blanks():
    record = warc._parse(b"WARC/1.0\r\nWARC-Type:response\r\nWARC-Record-ID: <urn:page:7>\r\nContent-Length:17\r\n\r\n"
                         b"HTTP/1.1 200\r\n\r\nx")
    assert (record[0], record[1], record[-1]) == ("7", "response", b"x")
