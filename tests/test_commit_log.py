import json
import os

from replaysafe.sources.commit_log import (
    log_integrity,
    log_table_status,
    parse_log_lines,
    read_log_folders,
    txn_history,
    txn_latest_marks,
    unprotected_appends,
)
from tests.conftest import data


def _write_log(root):
    # A small transaction log made up for the test, with a torn last commit.
    log = f"{root}/t/_delta_log"
    os.makedirs(log)
    commits = {
        0: [{"commitInfo": {"operation": "WRITE"}}, {"protocol": {}}, {"metaData": {}}, {"add": {"size": 10}},
            {"txn": {"appId": "batch-demo", "version": 1}}],
        1: [{"commitInfo": {"operation": "WRITE"}}, {"add": {"size": 5}}],
        2: [{"commitInfo": {"operation": "STREAMING UPDATE"}}, {"txn": {"appId": "batch-demo", "version": 2}},
            {"txn": {"appId": "q", "version": 0}}],
    }
    for v, lines in commits.items():
        with open(f"{log}/{v:020d}.json", "w") as f:
            f.write("\n".join(json.dumps(x) for x in lines) + "\n")
    with open(f"{log}/{4:020d}.json", "w") as f:
        f.write('{"commitInfo": {}}\n\n{"add": {"path": "x"')
    with open(f"{log}/_last_checkpoint", "w") as f:
        f.write("{}")
    with open(f"{log}/{0:020d}.crc", "w") as f:
        f.write("crc")
    return f"{root}/t"


def test_log_folder_round_trip(spark, workdir):
    table = _write_log(workdir)
    lines = read_log_folders(spark, [table])
    assert not lines.inputFiles()  # tasks list the commit files, of which there may be millions
    parsed = parse_log_lines(lines)
    hist = [(r["version"], r["app_id"], r["txn_version"]) for r in txn_history(parsed).collect()]
    assert hist == [(0, "batch-demo", 1), (2, "batch-demo", 2), (2, "q", 0)]
    marks = {r["app_id"]: (r["max_txn_version"], r["at_version"], r["n_txns"]) for r in txn_latest_marks(parsed).collect()}
    assert marks == {"batch-demo": (2, 2, 2), "q": (0, 2, 1)}
    [status] = log_table_status(parsed).collect()
    assert (status["latest_version"], status["first_version"], status["n_commit_files"]) == (4, 0, 4)
    [check] = log_integrity(lines, parsed).collect()
    assert (check["missing"], check["blank_lines"], check["corrupt_lines"]) == (1, 1, 1)
    assert check["torn_tail"]
    [appends] = unprotected_appends(parsed).drop("table_path").collect()
    assert tuple(appends) == (4, 2, 1, 1)


def test_exported_lines_parse_like_python(spark):
    df = spark.read.parquet(f"{data('sf0.001')}/commit_log.parquet")
    parsed = {(r["table_path"], r["version"], r["line_no"]): r for r in parse_log_lines(df).collect()}
    for r in df.collect():
        name = r["log_file"].rsplit("/", 1)[1]
        if not (len(name) == 25 and name[:20].isdigit() and name.endswith(".json")):
            continue
        got = parsed[(r["log_file"].split("/_delta_log/")[0], int(name[:20]), r["line_no"])]
        if not r["line"].strip():
            assert got["action"] == "blank"
            continue
        try:
            value = json.loads(r["line"])
        except ValueError:
            assert got["action"] == "corrupt"
            continue
        if not isinstance(value, dict) or not value:
            assert got["action"] == "corrupt"
            continue
        assert got["action"] == next(iter(value))
        if got["action"] == "txn":
            assert (got["app_id"], got["txn_version"]) == (value["txn"]["appId"], value["txn"]["version"])


def test_text_after_the_object_is_corrupt(spark):
    path = "/t/_delta_log/" + "0" * 20 + ".json"
    lines = ['{"add":{}}', '{"add":{}}]garbage', '{"add":{}}, {"txn":{}}', '{"add":{}} "end"']
    found = parse_log_lines(spark.createDataFrame([(path, i, t) for i, t in enumerate(lines)], "log_file string, line_no int, line string"))
    assert [r.action for r in found.orderBy("line_no").collect()] == ["add", "corrupt", "corrupt", "corrupt"]
