"""Retry-safe ingestion of zipped JSON into Parquet tables, on Spark.

Archives land in a folder; each JSON member is decoded strictly on executors,
tagged with its origin and appended to a table whose commits are recorded in a
transaction ledger, so that a failed and replayed micro-batch adds nothing twice.
The package also covers versioned batch appends, exactly-once table copies,
archive export and audits of duplicates and transaction logs.
"""

from replaysafe.schemas import BINARY_FILE_SCHEMA, ORDER_SCHEMA
from replaysafe.sinks.ledger import KeyedWriter, LedgerTable
from replaysafe.streaming.drain import RunResult, drain
from replaysafe.streaming.ingest import ingest

__all__ = ["BINARY_FILE_SCHEMA", "ORDER_SCHEMA", "KeyedWriter", "LedgerTable", "RunResult", "drain", "ingest"]
