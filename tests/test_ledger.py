from pathlib import Path

import pytest

from replaysafe.sinks.ledger import CommitStages, LedgerTable, TableGroup
from replaysafe.streaming.copy import change_feed

SCHEMA = "order_id string, customer string, amount double"


def test_versions_with_gaps_and_a_late_backfill(spark, workdir):
    """A nightly job numbers its loads by day. A late load of day 12 comes after
    day 20 and is skipped although its rows are new; a manual load has no number."""
    t = LedgerTable(spark, f"{workdir}/nightly")
    versions, kept = [11, 20, 12, None, 20, 21], [11, 20, None, 21]
    for n, day in enumerate(versions):
        rows = spark.createDataFrame([(f"row-{n}", "depot", float(n))] * 2, SCHEMA)
        t.append(rows, None if day is None else "nightly", day)
    assert sorted(r.order_id for r in t.read().collect()) == sorted([f"row-{n}" for n in (0, 1, 3, 5)] * 2)
    assert [r.txn_version for r in t.history().collect()] == [v for v in kept if v]
    assert t.status().first() == (8, 3)


def test_ledger_in_many_files_appears_at_once(spark, workdir):
    """A bulk write that died while publishing its ledger left some of its files."""
    t = LedgerTable(spark, f"{workdir}/bulk")
    rows = spark.range(40).selectExpr("id as commit_id", "string(id) as order_id").repartition(4)
    entries = rows.selectExpr("commit_id", "order_id as app_id", "0L as txn_version", "1L as n_rows")
    t.commit_all(rows, entries, 0)
    assert t.read().count() == 40
    Path(t.ledger_dir, "batch=0", "_SUCCESS").unlink()
    assert t.latest_version() == -1 and t.ledger().count() == 0
    t.commit_all(rows, entries, 0)
    assert t.read().count() == 40 and t.latest_version() == 39


def test_feed_waits_for_unfinished_writes(spark, workdir):
    """A feed delivers what readers see, and a torn write once it is finished."""
    table, feed = LedgerTable(spark, f"{workdir}/t"), LedgerTable(spark, f"{workdir}/feed")

    def fed():
        assert change_feed(spark, table, feed.path, f"{workdir}/ck").ok
        return sorted(r.order_id for r in feed.read().collect())

    table.append(spark.createDataFrame([("o-1", "a", 1.0)], SCHEMA), "app", 0)
    table.append(spark.createDataFrame([("o-2", "b", 2.0)], SCHEMA), "app", 1)
    mark = Path(table.ledger_dir, "batch=1", "_SUCCESS")
    mark.unlink()
    assert fed() == ["o-1"] == [r.order_id for r in table.read().collect()]
    mark.touch()
    assert fed() == ["o-1", "o-2"]
    assert fed() == ["o-1", "o-2"]


def test_tables_of_a_group_are_ledger_tables(spark, workdir):
    group = TableGroup(spark, f"{workdir}/g")
    rows = spark.createDataFrame([("x", 0, "o-1"), ("x", 1, "o-2"), ("y", 0, "o-3")], "table string, commit_id long, order_id string")
    group.commit_all(rows, rows.selectExpr("table", "commit_id", "order_id as app_id", "0L as txn_version", "1L as n_rows"))
    x = group.table("x")
    assert x.latest_version() == 1 and sorted(r.order_id for r in x.read().collect()) == ["o-1", "o-2"]
    assert x.append(rows.limit(1).select("order_id"), "o-1", 0).first().status == "skipped"
    assert x.append(spark.createDataFrame([("o-4",)], "order_id string"), "o-1", 1).first().table_version == 2
    assert x.read().count() == 3 and group.table("y").read().count() == 1
    Path(group.ledger_dir, "_SUCCESS").unlink()
    assert group.table("y").latest_version() == -1 and group.ledger().count() == 1


def test_keyed_append_computes_its_input_once(spark, workdir):
    read = spark.sparkContext.accumulator(0)
    rows = spark.sparkContext.parallelize([(1, "a"), (2, "b")], 2).map(lambda r: (read.add(1), r)[1]).toDF("n long, task string")
    LedgerTable(spark, f"{workdir}/k").append_keyed(rows, "app", 0, "task")
    assert read.value == 2


def test_missing_table_and_rejections(spark, workdir):
    t = LedgerTable(spark, f"{workdir}/none")
    assert t.latest_version() == -1
    assert [tuple(r) for r in t.status().collect()] == [(0, -1)]
    df = spark.createDataFrame([("o-1", "a", 1.0)], SCHEMA)
    with pytest.raises(ValueError):
        t.append(df, "app", None)
    with pytest.raises(ValueError):
        t.append(df, None, 3)
    empty = t.append(spark.createDataFrame([], SCHEMA), "app", 0).first()
    assert empty["status"] == "empty" and t.latest_version() == -1
    # A call without rows records no version: version 0 still commits.
    assert t.append(df, "app", 0).first()["status"] == "appended"
    with pytest.raises(ValueError):
        t.append(spark.createDataFrame([("o-1", 1)], "order_id string, n int"))


def test_marks_belong_to_the_table(spark, workdir):
    a, b = LedgerTable(spark, f"{workdir}/a"), LedgerTable(spark, f"{workdir}/b")
    df = spark.createDataFrame([("o-1", "a", 1.0)], SCHEMA)
    assert a.append(df, "job", 5).first()["status"] == "appended"
    assert b.append(df, "job", 1).first()["status"] == "appended"
    assert a.append(df, "JOB", 1).first()["status"] == "appended"


def test_keyed_append(spark, workdir):
    t = LedgerTable(spark, f"{workdir}/k")
    rows = [("o-1", "a", 1.0, "t1"), ("o-2", "b", 2.0, "t1"), ("o-3", "c", 3.0, "t2"), ("o-4", "d", 4.0, None)]
    df = spark.createDataFrame(rows, SCHEMA + ", task string")
    out = {r["task"]: r for r in t.append_keyed(df, "app", 0, "task").collect()}
    assert out["t1"]["status"] == "appended" and out["t1"]["n_rows"] == 2
    assert out[None]["status"] == "rejected" and out[None]["app_id"] is None
    assert t.read().count() == 3
    again = {r["task"]: r["status"] for r in t.append_keyed(df, "app", 0, "task").collect()}
    assert again == {"t1": "skipped", "t2": "skipped", None: "rejected"}
    assert t.read().count() == 3
    assert sorted(r["app_id"] for r in t.marks().collect()) == ["app/t1", "app/t2"]


def test_crash_between_data_and_ledger_is_invisible(spark, workdir):
    t = LedgerTable(spark, f"{workdir}/c")
    df = spark.createDataFrame([("o-1", "a", 1.0)], SCHEMA)
    t.append(df, "app", 0)

    def die(stage, _n):
        if stage == CommitStages.DATA_WRITTEN:
            raise RuntimeError("killed")

    with pytest.raises(RuntimeError):
        t.append(spark.createDataFrame([("o-2", "b", 2.0)], SCHEMA), "app", 1, on_stage=die)
    assert t.read().count() == 1 and t.latest_version() == 0
    assert t.append(spark.createDataFrame([("o-2", "b", 2.0)], SCHEMA), "app", 1).first()["status"] == "appended"
    assert sorted(r["order_id"] for r in t.read().collect()) == ["o-1", "o-2"]


def test_keyed_writer_skips_a_replayed_batch(spark, workdir):
    from replaysafe import KeyedWriter

    writer = KeyedWriter("zip-ingest")
    df = spark.createDataFrame([("o-1", "a", 1.0)], SCHEMA)
    path = f"{workdir}/w"
    assert writer.append(df, path, 0, "a.zip/1.json").first()["status"] == "appended"
    assert writer.append(df, path, 1, "a.zip/2.json").first()["status"] == "appended"
    assert writer.append(df, path, 1, "a.zip/2.json").first()["status"] == "skipped"
    assert writer.append(df, path, 1, "a.zip/1.json").first()["status"] == "appended"
    assert LedgerTable(spark, path).read().count() == 3


def test_audit_finds_a_commit_whose_data_changed(spark, workdir):
    t = LedgerTable(spark, f"{workdir}/a")
    for i in range(3):
        rows = [(f"o-{i}-{k}", "c", 1.0) for k in range(i + 1)]
        t.append(spark.createDataFrame(rows, SCHEMA), "app", i)
    assert all(r["consistent"] for r in t.audit().collect())
    # Rewrite the data of commit 1 with one row missing, as a damaged copy would.
    spark.createDataFrame([("o-1-0", "c", 1.0, 1)], SCHEMA + ", commit_id long").write.mode("overwrite").parquet(
        f"{t.data_dir}/batch=1"
    )
    bad = {r["table_version"]: (r["ledger_rows"], r["data_rows"], r["consistent"]) for r in t.audit().collect()}
    assert bad == {0: (1, 1, True), 1: (2, 1, False), 2: (3, 3, True)}


def test_leftover_temporary_output_is_ignored_and_overwritten(spark, workdir):
    import os

    from replaysafe.storage import local_path

    t = LedgerTable(spark, f"{workdir}/tmp")
    df = spark.createDataFrame([("o-1", "a", 1.0)], SCHEMA)
    t.append(df, "app", 0)
    # What a writer killed mid-job leaves behind in the next ledger and data folders.
    for folder in (t.ledger_dir, t.data_dir):
        junk = local_path(f"{folder}/batch=1/_temporary/0/task")
        os.makedirs(junk)
        with open(f"{junk}/part-0.parquet", "wb") as f:
            f.write(b"not parquet")
    assert t.latest_version() == 0 and t.read().count() == 1
    assert t.append(spark.createDataFrame([("o-2", "b", 2.0)], SCHEMA), "app", 1).first()["table_version"] == 1
    assert sorted(r["order_id"] for r in t.read().collect()) == ["o-1", "o-2"]


def test_gaps_between_versions_and_restarts_at_zero(spark, workdir):
    t = LedgerTable(spark, f"{workdir}/gaps")
    df = spark.createDataFrame([("o-1", "a", 1.0)], SCHEMA)
    statuses = [t.append(df, "app", v).first()["status"] for v in (0, 7, 3, 8, 0)]
    assert statuses == ["appended", "appended", "skipped", "appended", "skipped"]


def test_empty_table_reads_with_the_given_schema(spark, workdir):
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("order_id", T.StringType())])
    t = LedgerTable(spark, f"{workdir}/never")
    assert t.read(default_schema=schema).columns == ["order_id"]
    assert t.read(with_version=True, default_schema=schema).columns == ["order_id", "table_version"]
    assert schema.fieldNames() == ["order_id"]
