import collections

import duckdb
import pytest

from replaysafe import jobs
from replaysafe.plans.deliveries import DeliveryHistory
from replaysafe.sources.landing import archive_deliveries, read_delivery_log
from tests import brute
from tests.conftest import data


def _deliveries():
    path = f"{data('odd')}/landing_files.parquet"
    return duckdb.sql(f"select path, modificationTime, length, content from '{path}'").fetchall()


def _history(spark):
    return DeliveryHistory(archive_deliveries(read_delivery_log(spark, f"{data('odd')}/landing_files.parquet")))


def _key(r):
    a = r[2]
    return (r[0], r[1], "nan" if a != a else a, r[3])


def test_exactly_once_matches_sequential_ingest(spark):
    expected = collections.Counter(map(_key, brute.ingest(_deliveries(), exactly_once=True)))
    got = collections.Counter(_key(tuple(r)) for r in _history(spark).exactly_once().collect())
    assert got == expected


def test_at_least_once_count_and_commits(spark):
    h = _history(spark)
    expected = brute.ingest(_deliveries(), exactly_once=False)
    assert h.at_least_once().count() == len(expected)
    tasks = h.committed_tasks().collect()
    assert len({r["source"] for r in tasks}) == len(tasks)
    assert all(r["app_id"] == "zip-ingest/" + r["source"] and r["n_rows"] > 0 for r in tasks)


def test_delivery_reports_are_consistent(spark):
    h = _history(spark)
    inv = h.inventory().collect()
    assert all(r["n_good"] + r["n_bad"] == r["n_members"] for r in inv)
    assert all(not r["opens"] and r["n_members"] == 0 for r in inv if not r["opens"])
    outcomes = h.run_outcomes().collect()
    assert sum(r["n_written"] for r in outcomes) == h.committed_tasks().count()
    assert all(r["n_written"] == 0 for r in outcomes if r["status"] == "ignored")
    cut = h.cut().collect()
    assert all(not r["written"] or r["good"] for r in cut)


def test_corrections_match_sequential_ingest(spark):
    deliveries = _deliveries()
    rows = sorted((d for d in deliveries if brute.is_archive(d[0], d[2])), key=lambda d: d[1])
    committed = {}
    done = set()
    for path, t, _n, content in rows:
        if path in done:
            continue
        ms = brute.members(content)
        if ms is None:
            continue
        stopped = False
        for name in sorted(ms, key=lambda s: s.encode("utf-8")):
            reason, recs = brute.validate(name, ms[name])
            if reason:
                stopped = True
                break
            src = f"{path.rsplit('/', 1)[1]}/{name}"
            if recs and src not in committed:
                committed[src] = (t, collections.Counter(brute.as_row(src, r) for r in recs))
        if not stopped:
            done.add(path)
    expected = set()
    for path, t, _n, content in rows:
        ms = brute.members(content) or {}
        for name, payload in ms.items():
            src = f"{path.rsplit('/', 1)[1]}/{name}"
            if src in committed and t > committed[src][0]:
                reason, recs = brute.validate(name, payload)
                if reason is None and collections.Counter(brute.as_row(src, r) for r in recs) != committed[src][1]:
                    expected.add((src, t.replace(tzinfo=None)))
    got = {(r["source"], r["corrected_at"].replace(tzinfo=None)) for r in _history(spark).ignored_corrections().collect()}
    assert got == expected


def test_written_history_is_consistent(spark, workdir):
    table = _history(spark).write_exactly_once(f"{workdir}/orders")
    audit = table.audit().collect()
    assert audit and all(r["consistent"] for r in audit)
    assert sum(r["ledger_rows"] for r in audit) == table.read().count()


@pytest.mark.parametrize(
    "job,plan", [(jobs.member_quarantine, DeliveryHistory.quarantine), (jobs.committed_tasks, DeliveryHistory.committed_tasks)]
)
def test_written_tables_hold_what_the_history_says(spark, job, plan):
    expected, got = plan(_history(spark)), job(spark, data("odd"))
    assert got.columns == expected.columns
    rows = collections.Counter(got.collect())
    assert rows and rows == collections.Counter(expected.collect())
