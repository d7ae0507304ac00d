import collections

from hypothesis import given, settings
from hypothesis import strategies as st

from replaysafe.plans.calls import CallLog, KeyedCallLog
from tests import brute
from tests.conftest import data


def _load(spark, sf="sf0.001"):
    req = spark.read.parquet(f"{data(sf)}/write_requests.parquet")
    rows = spark.read.parquet(f"{data(sf)}/request_rows.parquet")
    return req, rows


def _nan(v):
    return "nan" if v != v else v


def test_versioned_and_plain_match_call_by_call(spark):
    req, rows = _load(spark)
    reqs = [r.asDict() for r in req.collect()]
    body = [r.asDict() for r in rows.collect()]
    for mode in ("versioned", "plain"):
        log = CallLog(req, rows, mode)
        expected, final = brute.replay_calls(reqs, body, mode)
        got = {r["request_id"]: (r["status"], r["n_rows"], r["table_version"]) for r in log.outcomes().collect()}
        assert got == expected
        rows_got = collections.Counter(
            (r["target"], r["order_id"], r["customer"], _nan(r["amount"])) for r in log.committed_rows.collect()
        )
        assert rows_got == collections.Counter((t, o, c, _nan(a)) for t, o, c, a in final)


def test_keyed_parts(spark):
    req, rows = _load(spark)
    parts = KeyedCallLog(req, rows).outcomes().collect()
    marks = {}
    reqs = {r["request_id"]: r for r in req.collect()}
    for p in sorted(parts, key=lambda p: (p["request_id"], p["task"] or "")):
        q = reqs[p["request_id"]]
        if p["task"] is None:
            assert p["status"] == "rejected"
            continue
        k = (q["target"], p["app_id"])
        expected = "skipped" if k in marks and q["txn_version"] <= marks[k] else "appended"
        assert p["status"] == expected
        if expected == "appended":
            marks[k] = q["txn_version"]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(-2, 6), st.booleans()), max_size=30))
def test_running_gate_matches_a_dictionary_of_maxima(spark, calls):
    req = [(i + 1, "t", app, v if app else None) for i, (app, v, _rows) in enumerate(calls)]
    rows = [(i + 1, "k", f"o{i}", "c", 1.0) for i, (_a, _v, has) in enumerate(calls) if has]
    rdf = spark.createDataFrame(req, "request_id long, target string, app_id string, txn_version long")
    bdf = spark.createDataFrame(rows, "request_id long, task string, order_id string, customer string, amount double")
    got = {r["request_id"]: r["status"] for r in CallLog(rdf, bdf).outcomes().collect()}
    expected, _ = brute.replay_calls(
        [dict(zip(["request_id", "target", "app_id", "txn_version"], q)) for q in req],
        [dict(zip(["request_id", "task", "order_id", "customer", "amount"], r)) for r in rows],
    )
    assert got == {k: v[0] for k, v in expected.items()}
