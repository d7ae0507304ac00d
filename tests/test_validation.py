import io
import zipfile

import pytest
from pyspark.sql import functions as F

from replaysafe.functions.columns import source_of
from replaysafe.operators.archives import explode_archives
from replaysafe.operators.decode import check, read_records


@pytest.mark.parametrize(
    "name,payload,reason,n",
    [
        ("a.json", b'[{"order_id": "o-1", "customer": "x", "amount": 1.5}]', None, 1),
        ("a.json", b"[]", None, 0),
        ("a.json", b'  [ {"amount": NaN}, {"amount": Infinity}, {"amount": null} ]\n', None, 3),
        ("a.json", b'[{"amount": 1e3, "extra": {"nested": [1]}, "order_id": 7}]', None, 1),
        ("a.json", b'\xef\xbb\xbf[{"amount": 2.0}]', None, 1),
        ("a.json", b'[{"amount": 1.0, "amount": 2.5}]', None, 1),
        ("dir/", b"", "directory", 0),
        ("a.json", b"", "empty", 0),
        ("a.json", b'[{"customer": "\xff"}]', "not_utf8", 0),
        ("a.json", b'[{"order_id": "o-1", "amount": ', "not_json", 0),
        ("a.json", b'[{"amount": 1.0}] trailing', "not_json", 0),
        ("a.json", b'[{"amount": 1.0}]\n[{"amount": 2.0}]', "not_json", 0),
        ("a.json", b"[{'amount': 1.0}]", "not_json", 0),
        ("a.json", b"plain text", "not_json", 0),
        ("a.json", b"null", "not_array", 0),
        ("a.json", b'{"amount": 1.0}', "not_array", 0),
        ("a.json", b"[null]", "bad_element", 0),
        ("a.json", b"[1, 2]", "bad_element", 0),
        ("a.json", b'[{"amount": "1.5"}]', "bad_type", 0),
        ("a.json", b'[{"amount": 5}]', "bad_type", 0),
        ("a.json", b'[{"amount": "NaN"}]', "bad_type", 0),
        ("a.json", b'[{"amount": 1.0, "amount": 2}]', "bad_type", 0),
        ("a.json", b"[{},]", "not_json", 0),
        ("a.json", b"[{} {}]", "not_json", 0),
        ("a.json", b"   ", "not_json", 0),
        ("a.json", b"[{}, 12, true]", "bad_element", 0),
        ("a.json", b"[{}, 12, tru]", "not_json", 0),
        ("a.json", b"[{'a': 1}, \xff]", "not_utf8", 0),
        ("a.json", b'[{"a": ' + b"[" * 1100 + b"]" * 1100 + b"}]", None, 1),
        ("a.json", b'[{"a": ' + b"7" * 6000 + b"}]", None, 1),
        ("a.json", '[{"customer": "\u96ea\U0001f642", "amount": -1.5E-7}, {}]'.encode(), None, 2),
    ],
)
@pytest.mark.parametrize("step", [1, 7, 1 << 20])
def test_member_rules(name, payload, reason, n, step):
    assert check(name, io.BytesIO(payload), ["amount"], step) == (reason, n)


def _zip(entries):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in entries:
            zf.writestr(name, data)
    return buf.getvalue()


def test_explode_archives_edge_cases(spark):
    # Archives made up for the test: odd names, repeats, a directory, junk.
    good = b'[{"order_id": "o-1", "customer": "c", "amount": 1.0}]'
    rows = [
        ("/l/a b.zip", _zip([("10.json", good), ("2.json", good), ("x/", b""), ("2.json", b"[]")])),
        ("/l/empty.zip", _zip([])),
        ("/l/junk.zip", b"this is not a zip"),
        ("/l/cut.zip", _zip([("1.json", good)])[:-10]),
    ]
    df = spark.createDataFrame(
        [(p, p.rsplit("/", 1)[1], c) for p, c in rows], "path string, archive string, content binary"
    )
    out = explode_archives(df, passthrough=("path", "archive")).collect()
    by_path = {}
    for r in out:
        by_path.setdefault(r["path"], []).append(r)
    a = sorted(by_path["/l/a b.zip"], key=lambda r: r["entry_no"])
    assert [r["member"] for r in a] == ["10.json", "2.json", "x/", "2.json"]
    assert [r["is_last"] for r in a] == [True, False, True, True]
    # A repeated name carries the validation of its last entry.
    assert a[1]["n_records"] == 0 and a[3]["n_records"] == 0 and a[1]["good"]
    assert a[2]["reason"] == "directory"
    assert "/l/empty.zip" not in by_path
    for p in ("/l/junk.zip", "/l/cut.zip"):
        [r] = by_path[p]
        assert r["error"] == "not_zip" and r["member"] is None and r["n_bytes"] is None


def test_damaged_entry_is_one_bad_member(spark):
    # Made up for the test: one stored byte is changed, so its checksum fails.
    blob = _zip([("1.json", b"[]"), ("2.json", b'[{"customer": "spoilt"}]'), ("3.json", b"[{}]")]).replace(b"spoilt", b"Spoilt")
    df = spark.createDataFrame([("/l/a.zip", "a.zip", blob)], "path string, archive string, content binary")
    rows = explode_archives(df, passthrough=("path",)).orderBy("entry_no").collect()
    assert [(r["member"], r["error"], r["reason"], r["n_records"]) for r in rows] == [
        ("1.json", None, None, 0), ("2.json", None, "not_json", 0), ("3.json", None, None, 1)]


def test_lineage_tag_keeps_names_exactly(spark):
    df = spark.createDataFrame([("batch 01.zip", "10.json"), ("B.zip", " x/y.json")], "archive string, member string")
    found = df.select(source_of(F.col("archive"), F.col("member"))).collect()
    assert [r[0] for r in found] == ["batch 01.zip/10.json", "B.zip/ x/y.json"]


def records(spark, *members):
    """All records of one archive with these members, as the two passes find them."""
    blob = _zip([(f"{k}.json", m) for k, m in enumerate(members)])
    df = spark.createDataFrame([("a.zip", blob)], "archive string, content binary")
    good = explode_archives(df, ("archive",)).where("good")
    return [tuple(r) for r in read_records(df, good, ["archive"], ["member"]).orderBy("member", "order_id").collect()]


def test_numbers_in_text_fields_keep_their_spelling(spark):
    text = '''[{"order_id": 1.10, "customer" : -1e3, "amount": 2.50},
        {"order_id": "7", "customer": "\\"customer\\": 1.10", "amount": 1e1},
        {"order_id": "8", "customer": {"order_id": 1.10, "é": [true, null, "x"]}, "amount": NaN}]'''
    first, second, third = records(spark, text)
    assert first == ("0.json", "1.10", "-1e3", 2.5) and second == ("0.json", "7", '"customer": 1.10', 10.0)
    assert third[2] == '{"order_id":1.10,"é":[true,null,"x"]}' and third[3] != third[3]


def test_good_members_lose_no_records(spark):
    deep = '[{"order_id": "deep", "x": ' + "[" * 1100 + "]" * 1100 + "}]"
    long = '[{"order_id": "long", "amount": 0.' + "3" * 1100 + '}, {"order_id": ' + "9" * 1100 + "}]"
    assert records(spark, deep, "[]", "[null]", long) == [
        ("0.json", "deep", None, None), ("3.json", "9" * 1100, None, None), ("3.json", "long", None, 1 / 3)]


def test_a_different_number_of_records_stops_the_read(spark):
    df = spark.createDataFrame([("a.zip", _zip([("1.json", "[{}, {}]")]))], "archive string, content binary")
    chosen = spark.createDataFrame([("a.zip", "1.json", 3)], "archive string, member string, n_records long")
    with pytest.raises(Exception, match="2 records, 3 were counted"):
        read_records(df, chosen, ["archive"]).collect()


def test_large_archive_is_read_in_place():
    """An archive of 8 MB, with made-up content, is opened without a second copy of it."""
    import os
    import tracemalloc

    import pyarrow as pa

    from replaysafe.operators.zips import open_archive

    out, noise = io.BytesIO(), os.urandom(8 << 20)
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("noise.bin", noise)
    blob = pa.py_buffer(out.getvalue())
    tracemalloc.start()
    with open_archive(blob).open("noise.bin") as stream:
        size = sum(len(step) for step in iter(lambda: stream.read(1 << 16), b""))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert size == len(noise) and peak < 2 << 20


def test_short_members_are_parsed_at_once():
    from replaysafe.operators.decode import JsonText

    text = b'[{"amount": 1.5}, {"amount": NaN}, {}]'
    assert [len(found) for found in JsonText(io.BytesIO(text)).elements()] == [3]
    assert [len(found) for found in JsonText(io.BytesIO(text), step=8).elements()] == [1, 1, 1]
