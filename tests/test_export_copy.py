import collections


from replaysafe import jobs
from replaysafe.plans.deliveries import DeliveryHistory
from replaysafe.sinks.archives import export_orders
from replaysafe.sinks.ledger import LedgerTable
from replaysafe.sources.landing import read_landing
from replaysafe.streaming.copy import change_feed, copy_parquet
from tests.conftest import data

SCHEMA = "order_id string, customer string, amount double, source string"


def _k(r):
    a = r["amount"]
    return (r["order_id"], r["customer"], "nan" if a is not None and a != a else a, r["source"])


def test_export_then_decode_is_exact(spark, workdir):
    # Rows made up for the test: nulls, NaN, infinities, integers, quotes.
    rows = [("o-1", 'a "q" \\ b', 1.0, "x.zip/m 1.json"), ("o-1", 'a "q" \\ b', 1.0, "x.zip/m 1.json"),
            (None, None, None, "x.zip/10.json"), ("o-3", "ü", float("nan"), "y.zip/2.json"),
            ("o-4", "c", float("inf"), "y.zip/2.json"), ("o-5", "d", 1e21, "y.zip/d/3.json"),
            ("o-6", "e", 5.0, "no-slash")]
    df = spark.createDataFrame(rows, SCHEMA)
    written = export_orders(df, f"{workdir}/landing").collect()
    assert sorted((r["archive"], r["member"], r["n_records"]) for r in written) == [
        ("x.zip", "10.json", 1), ("x.zip", "m 1.json", 2), ("y.zip", "2.json", 2), ("y.zip", "d/3.json", 1)]
    back = DeliveryHistory(read_landing(spark, f"{workdir}/landing")).json_records().collect()
    assert collections.Counter(map(_k, back)) == collections.Counter(_k(r) for r in df.collect() if "/" in r["source"])


def test_copy_is_exactly_once_per_checkpoint(spark, workdir):
    schema = spark.read.parquet(f"{data('sf0.001')}/ingested_orders.parquet").schema
    args = (spark, data("sf0.001"), schema, f"{workdir}/copy")
    for _ in range(2):
        assert copy_parquet(*args, f"{workdir}/ck1", glob="ingested_orders.parquet").ok
    source = spark.read.parquet(f"{data('sf0.001')}/ingested_orders.parquet")
    copy = LedgerTable(spark, f"{workdir}/copy")
    assert copy.read().count() == source.count()
    ids = {r["app_id"] for r in copy.history().collect()}
    assert len(ids) == 1
    assert copy_parquet(*args, f"{workdir}/ck2", glob="ingested_orders.parquet").ok
    assert copy.read().count() == 2 * source.count()
    assert len({r["app_id"] for r in copy.history().collect()}) == 2


def test_change_feed_delivers_each_commit_once(spark, workdir):
    t = LedgerTable(spark, f"{workdir}/t")
    for i, v in enumerate([0, 0, 1]):
        t.append(spark.createDataFrame([(f"o-{i}", "c", 1.0)], "order_id string, customer string, amount double"), "app", v)
    for _ in range(2):
        assert change_feed(spark, t, f"{workdir}/feed", f"{workdir}/ck").ok
    feed = LedgerTable(spark, f"{workdir}/feed").read().orderBy("table_version").collect()
    assert [(r["order_id"], r["table_version"]) for r in feed] == [("o-0", 0), ("o-2", 1)]


def test_copy_reads_a_folder_of_part_files(spark, workdir):
    orders = spark.read.parquet(f"{data('sf0.001')}/ingested_orders.parquet")
    orders.repartition(3).write.parquet(f"{workdir}/ingested_orders.parquet")
    assert jobs.table_copy(spark, workdir).exceptAll(orders.select("order_id", "customer", "amount", "source")).isEmpty()
    assert jobs.table_copy(spark, workdir).count() == orders.count()


def test_feed_repeats_nothing_when_a_ledger_has_many_files(spark, workdir):
    t = LedgerTable(spark, f"{workdir}/t")
    rows = spark.range(4).selectExpr("0L as commit_id", "string(id) as order_id")
    entries = rows.selectExpr("commit_id", "order_id as app_id", "0L as txn_version", "1L as n_rows").repartition(4)
    t.commit_all(rows, entries, 0)
    assert change_feed(spark, t, f"{workdir}/feed", f"{workdir}/ck", max_commits_per_trigger=1).ok
    assert LedgerTable(spark, f"{workdir}/feed").read().count() == 4
