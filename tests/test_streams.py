"""Streams over delivery logs, landing folders and events, against plain versions."""

from collections import Counter

import pytest

from replaysafe import jobs
from replaysafe.sinks.ledger import CommitStages
from replaysafe.streaming.deliveries import DeliveryLogIngest
from tests import brute
from tests.conftest import data


def rows(df):
    """A table's rows with NaN as a value that equals itself."""
    return Counter(tuple("nan" if x != x else x for x in r) for r in df.collect())


def deliveries(spark, sf):
    log = spark.read.parquet(f"{data(sf)}/landing_files.parquet").collect()
    return [(r.path, r.modificationTime, r.length, bytes(r.content)) for r in log]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_delivery_log_streams(spark, sf):
    log = deliveries(spark, sf)
    assert rows(jobs.ingest_exactly_once(spark, data(sf))) == Counter(brute.ingest(log))


def test_delivery_log_survives_crashes_and_comes_in_parts(spark, workdir):
    """The process dies at each point of a commit; the log comes in several files."""
    log = spark.read.parquet(f"{data('sf0.001')}/landing_files.parquet")
    log.repartitionByRange(3, "modificationTime").sortWithinPartitions("modificationTime").write.parquet(f"{workdir}/log")
    deaths = [CommitStages.DATA_WRITTEN, CommitStages.LEDGER_WRITTEN, CommitStages.DATA_WRITTEN]

    def die(stage, _version):
        if deaths and stage == deaths[0]:
            deaths.pop(0)
            raise RuntimeError("killed")

    ingest = DeliveryLogIngest(spark, f"{workdir}/orders", on_stage=die)
    statuses = [ingest.run(f"{workdir}/log", f"{workdir}/checkpoint", 1).status for _ in range(5)]
    assert statuses == ["failed", "failed", "failed", "ok", "ok"]
    assert rows(ingest.table.read()) == Counter(brute.ingest(deliveries(spark, "sf0.001")))


def test_folder_stream(spark):
    found = spark.read.parquet(f"{data('sf0.001')}/landing_drops.parquet").collect()
    table, runs, members = brute.folder_stream([(r.file_id, r.dropped_at, r.file_name, bytes(r.content)) for r in found])
    job, n = jobs._folder_stream(spark, data("sf0.001"))
    assert n == max(r[0] for r in runs)
    assert rows(job.table.read()) == Counter(table)
    assert rows(job.tries()) == Counter(r for r in runs if r[1] is not None)
    assert rows(job.member_outcomes()) == Counter(members)


def test_corrections_apply_once(spark, workdir):
    history = jobs.delivery_history(spark, data("odd"))
    table = history.write_exactly_once(workdir)
    history.apply_corrections(table)
    once, version = rows(table.read()), table.latest_version()
    assert once == Counter(brute.corrected(deliveries(spark, "odd")))
    assert table.status().first().n_rows == sum(once.values())
    history.apply_corrections(table)
    assert rows(table.read()) == once and table.latest_version() == version
