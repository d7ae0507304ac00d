import json
import os

import pytest

from replaysafe.plans.deliveries import DeliveryHistory
from replaysafe.sinks.archives import write_archives
from replaysafe.sinks.ledger import LedgerTable
from replaysafe.sources.landing import read_landing
from replaysafe.streaming.ingest import ingest

def sold(*amounts):
    """Made-up till records, one for each amount."""
    return [{"order_id": f"till-{a}", "customer": "walk-in", "amount": a} for a in amounts]


@pytest.fixture()
def deliver(spark):
    """Lands archives of made-up members; bytes of a str member are taken as they are."""

    def land(folder, name, members):
        rows = [(name, m, (c if isinstance(c, str) else json.dumps(c)).encode()) for m, c in members.items()]
        write_archives(spark.createDataFrame(rows, "archive string, member string, payload binary"), folder).count()

    return land


@pytest.mark.parametrize("exactly_once", [True, False])
def test_archive_lands_while_another_waits_for_repair(spark, deliver, workdir, exactly_once):
    """Monday loads. Tuesday's second till is garbled, so the run stops after the
    first. Before the repair Wednesday lands too and gets a micro-batch of its own."""
    landing, table = f"{workdir}/landing", LedgerTable(spark, f"{workdir}/sales")
    tuesday = {"a.json": sold(2.5, 3.5, 4.5), "b.json": "[] and more", "c.json": sold(6.5)}

    def run():
        result = ingest(spark, landing, table.path, f"{workdir}/checkpoint", exactly_once)
        return result, sorted(r.amount for r in table.read().collect())

    deliver(landing, "monday.zip", {"a.json": sold(0.5), "b.json": [], "c.json": sold(1.5)})
    assert run()[1] == [0.5, 1.5]
    deliver(landing, "tuesday.zip", tuesday)
    result, amounts = run()
    assert not result.ok and "b.json" in result.error
    assert amounts == [0.5, 1.5, 2.5, 3.5, 4.5]
    deliver(landing, "wednesday.zip", {"a.json": sold(7.5)})
    deliver(landing, "tuesday.zip", tuesday | {"b.json": sold(5.5)})
    result, amounts = run()
    again = [] if exactly_once else [2.5, 3.5, 4.5]
    assert result.ok and amounts == sorted([0.5, 1.5, 2.5, 3.5, 4.5, 5.5, 6.5, 7.5, *again])


def test_stream_matches_history_plan(spark, deliver, workdir):
    """When each failed delivery is repaired before anything else lands, the
    live stream and the whole-history plan give the same table."""
    landing = f"{workdir}/landing"
    deliveries = [
        ("a.zip", {"1.json": [{"order_id": "x", "customer": "c", "amount": 1.5}], "2.json": "oops"}),
        ("a.zip", {"1.json": [{"order_id": "edited", "customer": "c", "amount": 9.5}],
                   "2.json": [{"order_id": "y", "customer": None, "amount": float("nan")}]}),
        ("b.zip", {"10.json": [{"order_id": "z", "customer": "d", "amount": 2.5}], "9.json": []}),
        ("b.zip", {"10.json": [{"order_id": "ignored", "customer": "d", "amount": 2.5}]}),
    ]
    log = []
    for i, (name, members) in enumerate(deliveries):
        deliver(landing, name, members)
        ingest(spark, landing, f"{workdir}/live", f"{workdir}/ck", max_files_per_trigger=1)
        snap = read_landing(spark, landing).where(f"archive = '{name}'").collect()[0]
        log.append((snap["path"], i, snap["length"], bytes(snap["content"]), name))
    rows = spark.createDataFrame(
        [(p, n, i, ln, c) for p, i, ln, c, n in log],
        "path string, archive string, t long, length long, content binary",
    ).selectExpr("path", "archive", "timestamp_seconds(t) as modificationTime", "length", "content", "t as delivery_id")
    planned = DeliveryHistory(rows).exactly_once()
    live = LedgerTable(spark, f"{workdir}/live").read()

    def key(r):
        return (r["order_id"] or "", str(r["amount"]), r["source"])

    assert sorted(map(key, live.collect())) == sorted(map(key, planned.collect()))
    assert sorted(r["order_id"] for r in live.collect()) == ["x", "y", "z"]


def _orders(table):
    return sorted((r["order_id"], r["source"]) for r in table.read().collect())


def test_replays_edits_and_arrivals(spark, deliver, workdir):
    landing, ck = f"{workdir}/landing", f"{workdir}/ck"
    table = LedgerTable(spark, f"{workdir}/orders")

    def run():
        return ingest(spark, landing, table.path, ck, max_files_per_trigger=1).status

    rec = [{"order_id": "a1", "customer": "x", "amount": 1.0}]
    # First member bad: nothing lands, the batch fails.
    deliver(landing, "a.zip", {"1.json": "[{", "2.json": rec})
    assert run() == "failed" and table.read().count() == 0
    # Still broken on the replay: fails again, still nothing.
    deliver(landing, "a.zip", {"1.json": "null", "2.json": rec})
    assert run() == "failed" and table.read().count() == 0
    # Repaired: both members land under the same batch id.
    deliver(landing, "a.zip", {"1.json": [{"order_id": "a0", "customer": "x", "amount": 0.5}], "2.json": rec})
    assert run() == "ok"
    assert _orders(table) == [("a0", "a.zip/1.json"), ("a1", "a.zip/2.json")]
    # Second archive: member 1 lands, member 2 is bad.
    deliver(landing, "b.zip", {"1.json": [{"order_id": "b1", "customer": "y", "amount": 2.0}], "2.json": "[1]"})
    assert run() == "failed"
    # A new archive arrives during the failure; the repair also edits b/1.
    deliver(landing, "c.zip", {"1.json": [{"order_id": "c1", "customer": "z", "amount": 3.0}]})
    deliver(landing, "b.zip", {"1.json": [{"order_id": "EDITED", "customer": "y", "amount": 2.0}],
                            "2.json": [{"order_id": "b2", "customer": "y", "amount": 2.5}]})
    assert run() == "ok"
    got = _orders(table)
    assert ("EDITED", "b.zip/1.json") not in got
    assert [o for o, _ in got] == ["a0", "a1", "b1", "b2", "c1"]
    # A new checkpoint restarts batch ids at 0, so b.zip may come with a higher one
    # than it committed with. Its members are skipped all the same.
    for k, name in enumerate(["a.zip", "c.zip", "b.zip"]):
        os.utime(f"{landing}/{name}", (1_700_000_000 + k, 1_700_000_000 + k))
    assert ingest(spark, landing, table.path, f"{workdir}/ck-new", max_files_per_trigger=1).status == "ok"
    assert [o for o, _ in _orders(table)] == ["a0", "a1", "b1", "b2", "c1"]


def test_jobs_per_batch_do_not_grow_with_members(spark, deliver, workdir):
    from replaysafe.streaming.ingest import ArchiveIngest

    tracker = spark.sparkContext.statusTracker()
    counts = []
    for n in (2, 40):
        landing = f"{workdir}/landing-{n}"
        members = {f"m-{i:03d}.json": [{"order_id": f"o-{i}", "customer": "c", "amount": 1.5}] for i in range(n)}
        deliver(landing, "a.zip", members)
        deliver(landing, "b.zip", members)
        job = ArchiveIngest(spark, f"{workdir}/orders-{n}")
        stream = read_landing(spark, landing, streaming=True).select("archive", "content")
        query = (
            stream.writeStream.foreachBatch(job.process_batch)
            .option("checkpointLocation", f"{workdir}/ck-{n}")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        counts.append(len(tracker.getJobIdsForGroup(str(query.runId))))
        assert LedgerTable(spark, f"{workdir}/orders-{n}").read().count() == 2 * n
    assert counts[0] == counts[1]


def test_each_run_takes_few_jobs(spark, deliver, workdir):
    """A folder that fills in many small drops pays for the jobs of each run, not for its archives."""
    from replaysafe.streaming.ingest import ArchiveIngest
    from replaysafe.streaming.watch import DuplicateWatch

    def jobs_of(step):
        group = f"{workdir}-{step.__name__}"
        spark.sparkContext.setJobGroup(group, "")
        step()
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    deliver(f"{workdir}/landing", "a.zip", {"a.json": sold(0.5), "b.json": sold(0.5)})
    ingest = ArchiveIngest(spark, f"{workdir}/orders")
    watch = DuplicateWatch(ingest.table, f"{workdir}/audit")
    archives = read_landing(spark, f"{workdir}/landing").select("archive", "content")

    def batch():
        ingest.process_batch(archives, 0)

    def audit():
        watch.update()

    def idle_audit():
        watch.update()

    counts = [jobs_of(step) for step in (batch, audit, idle_audit)]
    assert ingest.table.read().count() == 2
    assert counts[0] <= 20 and counts[1] <= 26 and counts[2] <= 4, counts


def test_stream_keeps_track_of_few_files(spark, deliver, workdir):
    """Many archives arrive as few files of notes; an empty one counts once it is filled,
    and one that was replaced after it arrived is not taken again."""
    from replaysafe.streaming.ingest import ArchiveIngest

    landing, files = f"{workdir}/landing", []
    job = ArchiveIngest(spark, f"{workdir}/orders")
    body = job.process_batch
    job.process_batch = lambda batch, n: (files.append(len(batch.inputFiles())), body(batch, n))
    deliver(landing, "00 é%20.zip", {"a.json": sold(0.5)})
    for i in range(1, 40):
        os.link(f"{landing}/00 é%20.zip", f"{landing}/{i:02d} é%20.zip")
    open(f"{landing}/late.zip", "w").close()
    assert job.run(landing, f"{workdir}/ck").ok and job.table.read().count() == 40
    assert len(files) == 1 and files[0] < 10
    deliver(landing, "late.zip", {"a.json": sold(99.5)})
    deliver(landing, "10 é%20.zip", {"b.json": sold(98.5)})
    assert job.run(landing, f"{workdir}/ck").ok and job.table.read().count() == 41
    assert job.run(landing, f"{workdir}/ck").ok and len(files) == 2
