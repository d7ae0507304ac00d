import random
from collections import Counter

import corpus_pipeline

RNG = random.Random(11)
WORDS = ["".join(RNG.choice("abcdefgh") for _ in range(RNG.randint(2, 8))) for _ in range(400)]


def prose(n):
    return " ".join(RNG.choice(WORDS) for _ in range(n))


def contents(docs):
    return Counter((r.doc_id, r.text) for r in docs.collect())


def test_one_row_of_each_group_stays(spark, table):
    text, other = prose(100), prose(100)
    near = text + " " + prose(3)
    docs = table((4, near), (3, text), (3, text), (None, text), (3, other), (None, other + " end"), (7, ""), (7, ""), (8, None), (None, ""), (None, ""))
    found = corpus_pipeline.without_near_duplicates(spark, docs, "")
    assert found.columns == docs.columns
    assert contents(found) == {(3, text): 1, (3, other): 1, (7, ""): 1, (8, None): 1, (None, ""): 2}


def test_documents_without_an_id_or_with_the_same_pass_all_stages(spark, table, workdir):
    odd = lambda n: " ".join(w + "&&&" for w in prose(n).split())
    good = [(i, prose(80)) for i in range(120)]
    good += [(None, prose(80)), (None, prose(80)), (5, prose(80))]
    bad = [(200 + i, odd(80)) for i in range(60)] + [(None, odd(80)), (3, odd(80))]
    ruled_out = [(None, "a few words"), (4, "some more words")]
    again = [good[6], good[120]]
    rows = [(i, t + "\nread on") for i, t in good + again] + bad + ruled_out
    table(*rows).write.parquet(f"{workdir}/documents.parquet")
    labels = [(i, int(i < 200)) for i in (*range(10, 120), *range(200, 260))]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{workdir}/labels.parquet")

    docs, left = spark.read.parquet(f"{workdir}/documents.parquet"), []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, workdir).write.parquet(f"{workdir}/{number}")
        docs = spark.read.parquet(f"{workdir}/{number}")
        left.append(docs)
    assert contents(left[0]) == Counter(rows) - Counter(bad)
    assert contents(left[1]) == Counter((i, t + "\nread on") for i, t in good + again)
    assert contents(left[2]) == Counter(good + again)
    assert contents(left[3]) == Counter(good)
    assert Counter(r.doc_id for r in docs.where("start = 0").collect()) == Counter(i for i, _ in good)


def test_near_duplicate_search_leaves_no_tables_behind(spark):
    import os

    from replaysafe.storage import local_path, shared_root

    folder = f"{local_path(shared_root(spark))}/replaysafe"
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    docs = spark.createDataFrame([(1, "one two three four five six"), (2, "one two three four five six"), (3, "")], "doc_id long, text string")
    kept = corpus_pipeline.without_near_duplicates(spark, docs, "")
    assert {name.rsplit("-", 1)[0] for name in set(os.listdir(folder)) - before} == {"keyed-documents", "kept-documents"}
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 3]
