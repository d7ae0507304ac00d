"""Audits of a landing folder and of the table that it fills, against plain versions."""

import io
import zipfile
from collections import Counter, defaultdict

import pytest

from replaysafe import jobs
from replaysafe.operators.drift import count_fields, field_types
from replaysafe.sinks.ledger import CommitStages, LedgerTable
from replaysafe.streaming.totals import RunningTotals
from replaysafe.streaming.watch import DuplicateWatch
from tests import brute
from tests.conftest import data


@pytest.fixture()
def outage(spark, workdir):
    """A folder of tables with the drops around the first outage, and their files."""
    drops = spark.read.parquet(f"{data('sf0.001')}/landing_drops.parquet")
    files = [(r.file_id, r.dropped_at, r.file_name, bytes(r.content)) for r in drops.collect()]
    times = sorted({f[1] for f in files})
    _, runs, _ = brute.folder_stream(files)
    failed = min(r[0] for r in runs if r[3] and r[2] == "failed")
    chosen = times[max(failed - 2, 0) : failed + 4]
    drops.where(drops.dropped_at.isin(chosen)).write.parquet(f"{workdir}/landing_drops.parquet")
    return workdir, [f for f in files if f[1] in chosen]


def test_duplicates_are_watched_run_by_run(spark, outage):
    folder, files = outage
    expected = []
    for run_no, time in enumerate(sorted({f[1] for f in files}), 1):
        table, _, _ = brute.folder_stream([f for f in files if f[1] <= time], exactly_once=False)
        repeated = [n for n in Counter(table).values() if n > 1]
        expected.append((run_no, len(table), len(repeated), sum(repeated) - len(repeated)))
    assert expected[-1][3] > expected[0][3]  # a replay wrote members again
    assert sorted(map(tuple, jobs.duplicate_watch(spark, folder).collect())) == expected


def test_watch_equals_full_audit_also_after_a_replacement(spark, workdir):
    table = LedgerTable(spark, f"{workdir}/t")
    watch = DuplicateWatch(table, f"{workdir}/audit")
    nan = float("nan")
    assert watch.update() == -1 and watch.history().count() == 0
    table.append(spark.createDataFrame([("a", nan), ("a", nan), (None, 0.0), ("b", None)], "k string, v double"))
    assert watch.update() == watch.update() == 0
    table.append(spark.createDataFrame([("a", nan), (None, -0.0), (None, None)], "k string, v double"))
    table.append(spark.createDataFrame([("b", None), ("c", 1.0)], "k string, v double"))
    watch.update()
    assert sorted(map(tuple, watch.history().collect())) == [(0, 4, 1, 1), (2, 9, 3, 4)]
    table.replace(table.read().distinct(), "clean", 0)
    watch.update()
    assert [tuple(r) for r in watch.history().collect()] == [(3, 5, 0, 0)]


def test_totals_survive_crashes_and_merges(spark, workdir):
    rows = [(c, float(i)) for i, c in enumerate(["x", "y", None, "x", "X", "y", "x"])]
    for i, row in enumerate(rows):
        spark.createDataFrame([row], "customer string, amount double").coalesce(1).write.mode("append").parquet(f"{workdir}/in")
    deaths = [CommitStages.LEDGER_WRITTEN, CommitStages.DATA_WRITTEN]

    def die(stage, _version):
        if deaths and stage == deaths[0]:
            deaths.pop(0)
            raise RuntimeError("killed")

    totals = RunningTotals(spark, f"{workdir}/totals", ["customer"], merge_after=3, on_stage=die)
    stream = spark.readStream.schema("customer string, amount double").option("maxFilesPerTrigger", "1").parquet(f"{workdir}/in")
    assert [totals.run(stream, f"{workdir}/checkpoint").status for _ in range(4)] == ["failed", "failed", "ok", "ok"]
    expected = defaultdict(lambda: [0, 0])
    for c, a in rows:
        expected[c][0] += 1
        expected[c][1] += a
    assert {r.customer: [r.n_rows, float(r.revenue)] for r in totals.read("customer string").collect()} == expected
    assert totals.table.ledger().where("replaces").count() >= 1


def test_reconciliation(spark, outage):
    tables, files = outage
    table, _, _ = brute.folder_stream(files)
    loaded, landed, expected = defaultdict(Counter), {}, set()
    for row in table:
        loaded[row[3]][row] += 1
    folder = {f[2]: f[3] for f in sorted(files, key=lambda f: (f[1], f[0]))}
    for name, content in folder.items():
        if brute.is_archive(name, len(content)):
            ms = brute.members(content)
            landed.update({name: None} if ms is None else {f"{name}/{m}": brute.validate(m, c) for m, c in ms.items()})
    for source in loaded.keys() | landed.keys():
        held = loaded.get(source, Counter())
        if source not in landed:
            expected.add((source, "gone", held.total(), 0))
            continue
        if landed[source] is None or landed[source][0]:
            expected.add((source, "unreadable", held.total(), 0))
            continue
        records = Counter(brute.as_row(source, r) for r in landed[source][1])
        status = "equal" if records == held else "changed" if held else "missing"
        expected.add((source, status, held.total(), records.total()))
    got = [tuple(r) for r in jobs.landing_reconciliation(spark, tables).collect()]
    assert len(got) == len(expected) and set(got) == expected


def kind(value):
    if isinstance(value, float):
        return "decimal"
    return {type(None): "null", bool: "boolean", int: "integer", str: "text", dict: "object", list: "array"}[type(value)]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_fields_and_types_that_arrive(spark, sf):
    expected = {}
    for r in spark.read.parquet(f"{data(sf)}/landing_files.parquet").collect():
        if not brute.is_archive(r.path, r.length):
            continue
        for name, content in (brute.members(bytes(r.content)) or {}).items():
            reason, records = brute.validate(name, content)
            if reason == "bad_type":
                records = brute.json.loads(content.decode("utf-8-sig"))
            elif reason:
                continue
            for record in records:
                found = [(k, kind(v)) for k, v in record.items()]
                found += [(k, "missing") for k in ("order_id", "customer", "amount") if k not in record]
                for key in found:
                    n, first, last = expected.get(key, (0, r.modificationTime, r.modificationTime))
                    expected[key] = n + 1, min(first, r.modificationTime), max(last, r.modificationTime)
    got = {(r.field, r.json_type): (r.n_records, r.first_seen, r.last_seen) for r in jobs.schema_drift(spark, data(sf)).collect()}
    assert got == expected


def test_fields_of_one_member():
    """Made-up records, one of them with half a surrogate pair in a name."""
    text = b'[{"a": 1, "a": 1.5, "\\ud800": []}, {"b": {"a": NaN}}]'
    assert count_fields(io.BytesIO(text), ["a"]) == {("a", "decimal"): 1, ("a", "missing"): 1, ("?", "array"): 1, ("b", "object"): 1}
    for bad in (b"", b"{}", b"[1]", b'[{"a": 1}', b'[{"a": 1}] x', b"[\xff]"):
        assert not count_fields(io.BytesIO(bad), ["a"])


def test_no_deliveries_have_no_fields(spark):
    assert field_types(spark.createDataFrame([], "modificationTime timestamp, content binary")).count() == 0


def test_half_a_surrogate_pair_loads(spark):
    """A made-up customer name that UTF-8 cannot hold."""
    from replaysafe.operators.decode import read_records

    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as z:
        z.writestr("m.json", '[{"order_id": "\\ud800x", "customer": {"n": "\\udfff"}, "amount": 1.5}]')
    archives = spark.createDataFrame([("a", packed.getvalue())], "archive string, content binary")
    chosen = spark.createDataFrame([("a", "m.json", 1)], "archive string, member string, n_records long")
    assert [tuple(r) for r in read_records(archives, chosen, ["archive"]).collect()] == [("?x", '{"n":"?"}', 1.5)]
