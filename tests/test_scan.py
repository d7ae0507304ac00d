from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from replaysafe.operators.scan import running


@settings(max_examples=20, deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.one_of(st.none(), st.integers(-5, 5))), max_size=40),
    st.sampled_from(["max", "sum"]),
    st.booleans(),
)
def test_blocked_scan_equals_one_window(spark, rows, how, inclusive):
    df = spark.createDataFrame([(i * 3 + 1, k, v) for i, (k, v) in enumerate(rows)], "o long, k string, v long")
    got = running(df, ["k"], "o", F.col("v"), "r", how=how, inclusive=inclusive, block=4)
    agg = F.max if how == "max" else F.sum
    w = Window.partitionBy("k").orderBy("o").rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    want = df.withColumn("r", agg("v").over(w))
    if how == "sum":
        want = want.withColumn("r", F.coalesce("r", F.lit(0)))
    assert sorted(map(tuple, got.select("o", "r").collect())) == sorted(map(tuple, want.select("o", "r").collect()))


def test_composite_order_with_block_column(spark):
    rows = [(t, p) for t in range(10) for p in ("x", "y")]
    df = spark.createDataFrame(rows, "t long, p string")
    got = running(df, [], ["t", "p"], F.lit(1), "n", how="sum", inclusive=True, block_of=F.floor(F.col("t") / 3))
    ranks = sorted((r["t"], r["p"], r["n"]) for r in got.collect())
    assert [n for _, _, n in ranks] == list(range(1, 21))
