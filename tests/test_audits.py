import collections

import duckdb

from replaysafe.operators import audits
from tests.conftest import data


def _orders(spark):
    return spark.read.parquet(f"{data('odd')}/ingested_orders.parquet").select("order_id", "customer", "amount", "source")


def _k(r):
    a = r["amount"]
    return (r["order_id"], r["customer"], "nan" if a is not None and a != a else a, r["source"])


def test_duplicates_against_sql(spark):
    path = f"{data('odd')}/ingested_orders.parquet"
    con = duckdb.connect()
    con.execute(f"create view ingested_orders as select * from '{path}'")
    expected = {
        (o, c, "nan" if a is not None and a != a else a, s): n
        for o, c, a, s, n in con.execute(audits.DUPLICATE_ROWS_SQL).fetchall()
    }
    got = {_k(r): r["count"] for r in audits.duplicates(_orders(spark)).collect()}
    assert got == expected


def test_replayed_and_repair(spark):
    df = _orders(spark)
    pdf = df.toPandas()
    pdf["a"] = pdf["amount"].astype(str)
    counts = pdf.groupby(["source", "order_id", "customer", "a"], dropna=False).size()
    per_source = counts.groupby(level=0).agg(lambda s: (s % 2 == 0).all())
    flagged = set(per_source[per_source].index)
    assert {r["source"] for r in audits.replayed_sources(df).collect()} == flagged
    repaired = audits.repair_replayed(df).collect()
    before = collections.Counter(map(_k, df.collect()))
    after = collections.Counter(map(_k, repaired))
    for key, n in before.items():
        assert after[key] == (n // 2 if key[3] in flagged else n)


def test_replicate_spreads_large_counts(spark):
    df = spark.createDataFrame([("x", 10000), ("y", 1), ("z", 0)], "k string, n long")
    out = audits.replicate(df, "n", chunk=64).groupBy("k").count().collect()
    assert {r["k"]: r["count"] for r in out} == {"x": 10000, "y": 1}


def test_ordered_listing_and_totals(spark):
    # Rows made up for the test, with nulls, NaN and byte-order text.
    rows = [("b", "x", 1.0, "s"), (None, "x", 2.0, "s"), ("a", None, float("nan"), "s"), ("a", None, 3.0, "s"),
            ("B", "x", None, "s"), ("a", "é", 1.0, "r")]
    df = spark.createDataFrame(rows, "order_id string, customer string, amount double, source string")
    out = audits.ordered(df, ["source", "order_id", "customer", "amount"], 4).collect()
    assert [r["pos"] for r in out] == [1, 2, 3, 4]
    assert [(r["source"], r["order_id"]) for r in out] == [("r", "a"), ("s", None), ("s", "B"), ("s", "a")]
    assert out[3]["amount"] == 3.0
    totals = {r["source"]: r for r in audits.source_totals(df).collect()}
    assert str(totals["s"]["revenue"]) == "6.00" and totals["s"]["n_orders"] == 3 and totals["s"]["n_rows"] == 5


def test_duplicates_with_a_column_named_count(spark):
    # Rows made up for the test; the data already has a column called count.
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (2, None), (3, "c")], "count long, k string")
    out = audits.duplicates(df, count_col="n").collect()
    assert sorted((r["count"], r["k"], r["n"]) for r in out) == [(1, "a", 2), (2, None, 2)]
