"""Writers: the ledger table and archive export."""
