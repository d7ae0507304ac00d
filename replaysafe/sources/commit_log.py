"""Transaction logs of existing tables: one row per log line, parsed.

A table's log is a folder ``<table>/_delta_log/`` of commit files named by a
20-digit, zero-padded version plus ``.json``, one JSON object per line. Lines
come either from a table of exported lines (``log_file, line_no, line``) or
straight from the log folders (:func:`read_log_folders`); both parse the same
way, in the JVM, without any table-format library.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replaysafe.sources.files import list_files, matching, with_content
from replaysafe.sources.landing import base_name

COMMIT_FILE = r"^[0-9]{20}\.json$"

# The same parse in SQL: one row per line of a commit file, copies once.
PARSED_LOG_SQL = r"""
WITH f AS (
  SELECT log_file, line_no, any_value(line) AS line FROM commit_log GROUP BY log_file, line_no
), c AS (
  SELECT regexp_extract(log_file, '^(.*)/_delta_log/', 1) AS table_path,
         CAST(regexp_extract(log_file, '([0-9]{20})\.json$', 1) AS BIGINT) AS version,
         line_no, line
  FROM f WHERE regexp_matches(regexp_extract(log_file, '[^/]*$'), '^[0-9]{20}\.json$')
), a AS (
  SELECT *, CASE WHEN trim(line, ' ' || chr(9) || chr(13) || chr(10)) = '' THEN 'blank'
                 WHEN NOT coalesce(json_valid(line), false) OR json_type(line) <> 'OBJECT'
                      OR len(json_keys(line)) = 0 THEN 'corrupt'
                 ELSE json_keys(line)[1] END AS action
  FROM c
), parsed AS (
  SELECT table_path, version, line_no, action,
         CASE WHEN action = 'txn' THEN json_extract_string(line, '$.txn.appId') END AS app_id,
         CASE WHEN action = 'txn' THEN TRY_CAST(json_extract_string(line, '$.txn.version') AS BIGINT) END AS txn_version,
         CASE WHEN action = 'add' THEN TRY_CAST(json_extract_string(line, '$.add.size') AS BIGINT) END AS add_size,
         CASE WHEN action = 'commitInfo' THEN json_extract_string(line, '$.commitInfo.operation') END AS operation
  FROM a
)
"""

COMMIT_LOG_SCAN_SQL = PARSED_LOG_SQL + "SELECT table_path, version, line_no, action, app_id, txn_version FROM parsed"

LOG_TABLE_STATUS_SQL = PARSED_LOG_SQL + """
SELECT table_path, max(version) AS latest_version, min(version) AS first_version,
       count(DISTINCT version) AS n_commit_files
FROM parsed GROUP BY table_path
"""

TXN_HISTORY_SQL = PARSED_LOG_SQL + """
SELECT table_path, version, line_no, app_id, txn_version FROM parsed WHERE action = 'txn'
"""

TXN_LATEST_MARKS_SQL = PARSED_LOG_SQL + """
SELECT table_path, app_id, max(txn_version) AS max_txn_version,
       max(version) FILTER (WHERE txn_version = mx) AS at_version, count(*) AS n_txns
FROM (SELECT *, max(txn_version) OVER (PARTITION BY table_path, app_id) AS mx FROM parsed WHERE action = 'txn')
GROUP BY table_path, app_id
"""

LOG_ACTION_COUNTS_SQL = PARSED_LOG_SQL + """
SELECT table_path, count(DISTINCT version) AS n_commits,
       count(*) FILTER (WHERE action = 'add') AS n_add,
       count(*) FILTER (WHERE action = 'remove') AS n_remove,
       count(*) FILTER (WHERE action = 'txn') AS n_txn,
       CAST(coalesce(sum(add_size) FILTER (WHERE action = 'add'), 0) AS BIGINT) AS bytes_added,
       count(*) FILTER (WHERE action = 'commitInfo' AND operation = 'STREAMING UPDATE') AS n_streaming
FROM parsed GROUP BY table_path
"""

LOG_INTEGRITY_SQL = PARSED_LOG_SQL + """
, pointers AS (
  SELECT DISTINCT regexp_extract(log_file, '^(.*)/_delta_log/', 1) AS table_path
  FROM commit_log WHERE regexp_extract(log_file, '[^/]*$') = '_last_checkpoint'
)
SELECT p.table_path, min(version) AS first_version, max(version) AS latest_version,
       max(version) - min(version) + 1 - count(DISTINCT version) AS missing,
       count(*) FILTER (WHERE action = 'blank') AS blank_lines,
       count(*) FILTER (WHERE action = 'corrupt') AS corrupt_lines,
       coalesce(max(version) FILTER (WHERE action = 'corrupt') = max(version), false) AS torn_tail,
       bool_or(q.table_path IS NOT NULL) AS has_checkpoint_pointer
FROM parsed p LEFT JOIN pointers q ON p.table_path = q.table_path
GROUP BY p.table_path
"""

UNPROTECTED_APPENDS_SQL = PARSED_LOG_SQL + """
, commits AS (
  SELECT table_path, version, bool_or(action = 'add') AND NOT bool_or(action = 'remove') AS appends,
         bool_or(action = 'txn') AS named
  FROM parsed GROUP BY table_path, version
)
SELECT table_path, max(version) AS latest_version, count(*) FILTER (WHERE appends) AS n_appends,
       count(*) FILTER (WHERE appends AND NOT named) AS n_unprotected,
       max(version) FILTER (WHERE appends AND NOT named) AS last_unprotected
FROM commits GROUP BY table_path
"""


def read_log_folders(spark: SparkSession, table_paths: list[str]) -> DataFrame:
    """Lines of the commit files of the given tables, numbered from 1.

    A path may be a pattern, such as ``/warehouse/*``. Only ``.json`` files of the
    ``_delta_log`` folders are read, not the Parquet checkpoints beside them. A
    ``_last_checkpoint`` pointer is not among the lines; exported listings carry it.
    """
    folders = [f for p in table_paths for f in matching(spark, f"{p.rstrip('/')}/_delta_log")]
    name = base_name(F.col("path"))
    files = list_files(spark, folders).where(name.endswith(".json") & ~name.startswith("_") & ~name.startswith("."))
    files = with_content(files.select("path")).select(F.col("path").alias("log_file"), F.col("content").cast("string").alias("value"))
    # A file that ends with a newline has no line after it.
    body = F.regexp_replace("value", "\n$", "")
    lines = files.select("log_file", F.posexplode(F.split(body, "\n")).alias("i", "line"))
    return lines.select("log_file", (F.col("i") + 1).cast("int").alias("line_no"), "line")


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Parse exported log lines.

    Keeps commit files only; a line exported twice (same file and number)
    counts once. Output: table_path, version, line_no, action, app_id,
    txn_version, add_size, operation. ``action`` is the first top-level key
    of the line's object, 'blank' for an empty or white-space line and
    'corrupt' for anything that is not one complete JSON object.
    """
    name = F.substring_index(F.col("log_file"), "/", -1)
    commits = lines.where(name.rlike(COMMIT_FILE)).dropDuplicates(["log_file", "line_no"])
    text = F.col("line")
    blank = F.trim(text, F.lit(" \t\r\n")) == ""
    # Spark's JSON functions ignore text after the first value, so the line is
    # wrapped in an array with a last element of ours, which must be its second.
    values = F.from_json(F.concat(F.lit("["), text, F.lit(', "end"]')), "array<string>", {"allowSingleQuotes": "false"})
    single = (F.size(values) == 2) & (F.get(values, 1) == "end") & F.ltrim(text, F.lit(" \t\r\n")).startswith("{")
    keys = F.json_object_keys(text)
    action = (
        F.when(blank, "blank")
        .when(values.isNull() | ~single | keys.isNull() | (F.size(keys) == 0), "corrupt")
        .otherwise(keys[0])
    )
    parsed = commits.select(
        F.regexp_extract("log_file", r"^(.*)/_delta_log/", 1).alias("table_path"),
        F.regexp_extract(name, r"^([0-9]{20})", 1).try_cast("long").alias("version"),
        F.col("line_no").cast("int").alias("line_no"),
        action.alias("action"),
        text,
    )
    is_txn = F.col("action") == "txn"
    return parsed.select(
        "table_path",
        "version",
        "line_no",
        "action",
        F.when(is_txn, F.get_json_object("line", "$.txn.appId")).alias("app_id"),
        F.when(is_txn, F.get_json_object("line", "$.txn.version").try_cast("long")).alias("txn_version"),
        F.when(F.col("action") == "add", F.get_json_object("line", "$.add.size").try_cast("long")).alias("add_size"),
        F.when(F.col("action") == "commitInfo", F.get_json_object("line", "$.commitInfo.operation")).alias(
            "operation"
        ),
    )


def log_table_status(parsed: DataFrame) -> DataFrame:
    """Per table: latest and first commit file version and the file count."""
    return parsed.groupBy("table_path").agg(
        F.max("version").alias("latest_version"),
        F.min("version").alias("first_version"),
        F.countDistinct("version").alias("n_commit_files"),
    )


def unprotected_appends(parsed: DataFrame) -> DataFrame:
    """Per table: how many commits append rows, and how many of those name no
    transaction, so that a retry of the write would add its rows again.

    An append adds files and removes none. ``last_unprotected`` is null for a
    table without such a commit.
    """
    has = lambda action: F.bool_or(F.col("action") == action)
    commits = parsed.groupBy("table_path", "version").agg(
        (has("add") & ~has("remove")).alias("appends"), has("txn").alias("named")
    )
    unprotected = F.col("appends") & ~F.col("named")
    return commits.groupBy("table_path").agg(
        F.max("version").alias("latest_version"),
        F.count_if("appends").alias("n_appends"),
        F.count_if(unprotected).alias("n_unprotected"),
        F.max(F.when(unprotected, F.col("version"))).alias("last_unprotected"),
    )


def txn_history(parsed: DataFrame) -> DataFrame:
    """Every transaction identity recorded, in commit order."""
    return (
        parsed.where(F.col("action") == "txn")
        .select("table_path", "version", "line_no", "app_id", "txn_version")
        .orderBy("table_path", "version", "line_no")
    )


def txn_latest_marks(parsed: DataFrame) -> DataFrame:
    """The skip gate per table and application id: the highest version, the
    commit that recorded it (the latest if several) and the count."""
    txn = parsed.where(F.col("action") == "txn")
    best = F.max(F.struct("txn_version", "version")).alias("b")
    return txn.groupBy("table_path", "app_id").agg(best, F.count(F.lit(1)).alias("n_txns")).select(
        "table_path",
        "app_id",
        F.col("b.txn_version").alias("max_txn_version"),
        F.col("b.version").alias("at_version"),
        "n_txns",
    )


def log_action_counts(parsed: DataFrame) -> DataFrame:
    """Per table: commit files, add/remove/txn lines, bytes added, streaming commits."""
    a = F.col("action")
    return parsed.groupBy("table_path").agg(
        F.countDistinct("version").alias("n_commits"),
        F.count(F.when(a == "add", 1)).alias("n_add"),
        F.count(F.when(a == "remove", 1)).alias("n_remove"),
        F.count(F.when(a == "txn", 1)).alias("n_txn"),
        F.coalesce(F.sum(F.when(a == "add", F.col("add_size"))), F.lit(0)).cast("long").alias("bytes_added"),
        F.count(F.when((a == "commitInfo") & (F.col("operation") == "STREAMING UPDATE"), 1)).alias("n_streaming"),
    )


def log_integrity(lines: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per table: version range, missing versions, blank and corrupt lines, a
    torn last commit, and whether a checkpoint pointer file exists."""
    per_table = parsed.groupBy("table_path").agg(
        F.min("version").alias("first_version"),
        F.max("version").alias("latest_version"),
        F.countDistinct("version").alias("_n"),
        F.count(F.when(F.col("action") == "blank", 1)).alias("blank_lines"),
        F.count(F.when(F.col("action") == "corrupt", 1)).alias("corrupt_lines"),
    )
    corrupt_at = parsed.where(F.col("action") == "corrupt").groupBy("table_path").agg(
        F.max("version").alias("_corrupt_max")
    )
    pointer = (
        lines.where(F.substring_index("log_file", "/", -1) == "_last_checkpoint")
        .select(F.regexp_extract("log_file", r"^(.*)/_delta_log/", 1).alias("table_path"))
        .distinct()
        .withColumn("has_checkpoint_pointer", F.lit(True))
    )
    out = per_table.join(corrupt_at, "table_path", "left").join(pointer, "table_path", "left")
    return out.select(
        "table_path",
        "first_version",
        "latest_version",
        (F.col("latest_version") - F.col("first_version") + 1 - F.col("_n")).alias("missing"),
        "blank_lines",
        "corrupt_lines",
        F.coalesce(F.col("_corrupt_max") == F.col("latest_version"), F.lit(False)).alias("torn_tail"),
        F.coalesce("has_checkpoint_pointer", F.lit(False)).alias("has_checkpoint_pointer"),
    )
