"""Connected components of a distributed set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replaysafe.operators.joins import join_small
from replaysafe.storage import persist


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node reachable, for each node of
    ``links`` (a, b).

    In each round every node takes its least neighbour's name, twice over, and
    links are renamed with it; links within one name are done. Rounds grow as
    the logarithm of the longest chain. Tables are stored after each step, so a
    lost executor costs a step.
    """
    spark = links.sparkSession
    left = persist(links.select("a", "b").where("a != b").distinct(), spark, "links")
    ends = left.select(F.col("a").alias("node")).union(left.select("b")).distinct()
    names = persist(ends.withColumn("component", F.col("node")), spark, "components")
    while left.head(1):
        both = left.union(left.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("to")).withColumnRenamed("a", "name")
        least = persist(least, spark, "names")
        further = least.select(F.col("name").alias("to"), F.col("to").alias("further"))
        least = persist(join_small(least, further, ["to"], "left").select("name", F.coalesce("further", "to").alias("to")), spark, "names")
        names = _rename(names, least, "component", spark)
        left = _rename(_rename(left, least, "a", spark), least, "b", spark).where("a != b").distinct()
        left = persist(left, spark, "links")
    return names


def _rename(rows: DataFrame, names: DataFrame, column: str, spark) -> DataFrame:
    names = names.withColumnRenamed("name", column)
    found = join_small(rows, names, [column], "left").withColumn(column, F.coalesce("to", column)).drop("to")
    return persist(found.select(*rows.columns), spark, "renamed")
