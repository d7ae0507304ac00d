import os

from replaysafe.sources.landing import read_landing
from replaysafe.streaming.drain import drain


def test_batch_and_stream_scans_see_the_same_archives(spark, workdir):
    landing = f"{workdir}/landing"
    os.makedirs(landing)
    # Decoy files made up for the test, beside two archives (content is not inspected).
    files = {"a.zip": b"PK..", "b c.zip": b"not really a zip", "B.ZIP": b"x", "c.zip.tmp": b"x", "c.zip.part": b"x",
             ".hidden.zip": b"x", "_x.zip": b"x", "empty.zip": b"", "manifest.json": b"{}"}
    for name, data in files.items():
        with open(f"{landing}/{name}", "wb") as f:
            f.write(data)
    batch = sorted(r["archive"] for r in read_landing(spark, landing).collect())
    seen = []

    def collect(df, _batch_id):
        seen.extend(r["archive"] for r in df.select("archive").collect())

    result = drain(read_landing(spark, landing, streaming=True).select("archive"), collect, f"{workdir}/ck")
    assert result.ok
    assert batch == sorted(seen) == ["a.zip", "b c.zip"]


def test_workers_are_sent_few_archives_at_once(spark):
    """A log of large archives gets more partitions than there are cores."""
    from replaysafe.plans.deliveries import PART_BYTES, spread

    parts = 3 * spark.sparkContext.defaultParallelism
    log = spark.range(parts).selectExpr("id as delivery_id", f"{PART_BYTES}L as length", "cast('' as binary) as content")
    assert spread(log.coalesce(1)).rdd.getNumPartitions() == parts
