from replaysafe.operators.joins import join_small


def test_join_small_broadcasts_only_under_the_bound(spark, capsys):
    big = spark.createDataFrame([(i % 5, i) for i in range(100)], "k long, v long")
    small = spark.createDataFrame([(1, "a"), (3, "b")], "k long, tag string")
    for bound, broadcast in ((1000, True), (1, False)):
        out = join_small(big, small, ["k"], max_bytes=bound)
        assert out.count() == 40
        capsys.readouterr()
        out.explain()
        assert ("BroadcastHashJoin" in capsys.readouterr().out) == broadcast


def test_shuffled_join_keeps_its_partitions(spark):
    """Small partitions are not merged into one that a task could not hold."""
    big = spark.range(1000).selectExpr("id as k", "id as v")
    small = spark.range(0, 1000, 2).selectExpr("id as k", "'even' as tag")
    out = join_small(big, small, ["k"], max_bytes=1, parts=lambda: 23)
    assert out.count() == 500
    assert out.selectExpr("spark_partition_id() as p").distinct().count() == 23
