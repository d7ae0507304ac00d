"""Schemas shared across the package."""

from pyspark.sql import types as T

# The order record carried by every archive member, with every field nullable.
ORDER_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("customer", T.StringType()),
        T.StructField("amount", T.DoubleType()),
    ]
)

# One row per file, as Spark's binaryFile source reports it. Streams need it
# given explicitly.
BINARY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

# One row per application id per commit, as stored in a ledger file.
LEDGER_FILE_SCHEMA = T.StructType(
    [
        T.StructField("commit_id", T.LongType()),
        T.StructField("app_id", T.StringType()),
        T.StructField("txn_version", T.LongType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("table_schema", T.StringType()),
        T.StructField("replaces", T.BooleanType()),
    ]
)

# As read: ``batch`` is the partition folder ``batch=<n>`` of the write that
# holds the commit (its first commit id), filled in from the path.
LEDGER_SCHEMA = T.StructType(LEDGER_FILE_SCHEMA.fields + [T.StructField("batch", T.LongType())])

# What the archive expansion adds to each delivery row.
MEMBER_FIELDS = [
    T.StructField("entry_no", T.IntegerType()),
    T.StructField("member", T.StringType()),
    T.StructField("n_bytes", T.LongType()),
    T.StructField("is_last", T.BooleanType()),
    T.StructField("error", T.StringType()),
    T.StructField("good", T.BooleanType()),
    T.StructField("reason", T.StringType()),
    T.StructField("n_records", T.LongType()),
]
