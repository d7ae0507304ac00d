"""Batch load of a landing folder as it stands, with a quarantine.

Unlike the streaming ingest there is no fail-fast stop: every good member of
every archive is loaded, whatever precedes it, and bad members and archives
that do not open go to a quarantine table with one reason each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from replaysafe.plans.deliveries import DeliveryHistory
from replaysafe.sinks.ledger import LedgerTable


def backfill(spark: SparkSession, deliveries: DataFrame, table_path: str, quarantine_path: str) -> tuple[LedgerTable, LedgerTable]:
    """Load every good member of ``deliveries`` into the table at
    ``table_path`` and every bad one into ``quarantine_path``; one commit each."""
    history = DeliveryHistory(deliveries)
    table = LedgerTable(spark, table_path)
    table.append(history.good_records())
    quarantine = LedgerTable(spark, quarantine_path)
    quarantine.append(history.quarantine())
    return table, quarantine
