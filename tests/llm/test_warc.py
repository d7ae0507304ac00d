import hashlib
import io

from replaysafe.llm import warc
from replaysafe.storage import new_work_dir

PAGES = "page_id long, url string, html string"


def test_round_trip_with_revisits(spark):
    same = "x" * 1000
    pages = [(1, "u", same), (2, None, same), (3, "a\r\nb", "é" * 10), (4, "u", "é" * 10), (5, "u", None), (None, "u", same)]
    folder = new_work_dir(spark, "test")
    assert warc.write_archives(spark.createDataFrame(pages, PAGES), folder).selectExpr("sum(n_records)").first()[0] == 6
    found = {r.record_id: r for r in warc.read_archives(spark, folder, split_bytes=200).collect()}
    for page_id, _, html in pages:
        r, raw = found[f"urn:x-page:{'' if page_id is None else page_id}"], (html or "").encode()
        again = html == same and page_id != 2
        assert (r.record_type, r.refers_to) == (("revisit", "urn:x-page:2") if again else ("response", None))
        assert (r.payload_bytes, r.payload_digest) == (len(raw), hashlib.sha1(raw).hexdigest())
        assert r.payload is None if again else bytes(r.payload) == raw


def test_any_ranges_read_each_record_once():
    raw = b"".join(warc._record("response", k, "u", "d", "00" * 20, bytes(range(256)) * k, None) for k in range(12))
    whole = list(warc.members(io.BytesIO(raw), 0, len(raw)))
    assert len(whole) == 12
    for size in (1, 7, 100, 333, len(raw)):
        assert [m for k in range(0, len(raw), size) for m in warc.members(io.BytesIO(raw), k, k + size)] == whole


def test_an_archive_within_an_archive_is_one_payload():
    page = lambda k, payload: warc._record("response", k, "u", "d", "00" * 20, payload, None)
    inner = b"".join(page(k, hashlib.sha256(bytes([k])).digest() * 40) for k in range(3))
    raw = page(7, b"before") + page(8, inner) + page(9, b"after")
    for size in (50, 100, len(raw)):
        found = [warc.parse(m)[0]["warc-record-id"] for k in range(0, len(raw), size) for _, m in warc.members(io.BytesIO(raw), k, k + size)]
        assert found == [f"<urn:x-page:{k}>" for k in (7, 8, 9)]


def test_no_pages(spark):
    folder = new_work_dir(spark, "test")
    assert warc.write_archives(spark.createDataFrame([], PAGES), folder).count() == 0
