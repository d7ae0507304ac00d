"""Zip expansion and strict member validation, on executors.

``explode_archives`` turns every delivery row into one row per zip entry. It is
a ``mapInArrow`` over the delivery rows, so archives are opened where they are
read and never pass through the driver.

Each member name is also checked by the strict rules below, because Spark's own
JSON reader ignores text after the first value and accepts integers and quoted
special values in double fields. No record data is kept;
:func:`replaysafe.operators.decode.read_records` reads the members that count.

Validation of a member (the last entry of that name in the archive):

- ``directory``: the name ends with '/';
- ``empty``: zero bytes;
- ``not_utf8``: the bytes are not UTF-8 (one leading byte-order mark is dropped);
- ``not_json``: not exactly one JSON value, white space around it allowed, or
  a damaged entry, whose bytes cannot be unpacked or fail their checksum;
- ``not_array``: one value that is not an array;
- ``bad_element``: an element that is not an object;
- ``bad_type``: a floating-point field holds a string, an integer or another
  non-number; null, NaN, Infinity and numbers with a fraction or exponent pass.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from replaysafe.operators import decode, zips
from replaysafe.schemas import BINARY_FILE_SCHEMA, MEMBER_FIELDS, ORDER_SCHEMA
from replaysafe.sources.files import add_contents, dealt

NOT_ZIP = "not_zip"
#: Entries sent on at once.
FLUSH_ROWS = 20_000

# Tasks get this module's functions by value, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _entries(blob, float_fields: Sequence[str]) -> Iterator[tuple]:
    """The values of MEMBER_FIELDS for each entry; one row if the archive does not open."""
    try:
        archive = zips.open_archive(blob)
    except (*zips.UNREADABLE, ValueError):
        yield None, None, None, None, NOT_ZIP, False, NOT_ZIP, 0
        return
    checked = {}
    for name, info in archive.last.items():
        try:
            with archive.zip.open(info) as stream:
                checked[name] = decode.check(name, stream, float_fields)
        except zips.UNREADABLE:
            checked[name] = ("directory" if name.endswith("/") else "not_json"), 0
    for k, (name, info) in enumerate(archive.entries):
        reason, n = checked[name]
        yield k, name, info.file_size, archive.last[name] is info, None, reason is None, reason, n


def explode_archives(
    deliveries: DataFrame,
    passthrough: Sequence[str] = ("path", "archive", "modificationTime", "delivery_id"),
    record_schema: T.StructType = ORDER_SCHEMA,
    keep_content: bool = False,
) -> DataFrame:
    """One row per zip entry of every delivery, or one ``not_zip`` row.

    Output: the ``passthrough`` columns, then ``entry_no, member, n_bytes,
    is_last, error, good, reason, n_records``. ``member`` is the entry name byte
    for byte; a name repeated in one archive gives one row per entry, all carrying
    the verdict on its last entry, and ``is_last`` marks that one. ``keep_content`` adds
    ``content``, the archive's bytes, to its first entry; it is null in all other rows.
    Deliveries without a column ``content`` are files, which are read at their ``path``.
    """
    import pyarrow as pa
    from pyspark.sql.pandas.types import to_arrow_schema

    passthrough = [c for c in passthrough if c in deliveries.columns]
    stored = "content" in deliveries.columns
    source = deliveries.select(*passthrough, "content") if stored else dealt(deliveries.select(*{*passthrough, "path"}))
    out_type = T.StructType([source.schema[c] for c in passthrough] + MEMBER_FIELDS + [BINARY_FILE_SCHEMA["content"]] * keep_content)
    kinds = to_arrow_schema(T.StructType(MEMBER_FIELDS))
    float_fields = [f.name for f in record_schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches if stored else add_contents(batches):
            rows: list[tuple] = []
            of: list[int] = []

            def flush() -> pa.RecordBatch:
                given = batch.select(passthrough).take(pa.array(of, pa.int64()))
                found = [pa.array(c, f.type) for c, f in zip(zip(*rows), kinds)]
                if keep_content:
                    first = pa.array([k if row[0] == 0 else None for k, row in zip(of, rows)], pa.int64())
                    found.append(batch.column("content").take(first))
                out = pa.RecordBatch.from_arrays([*given.columns, *found], names=out_type.names)
                rows.clear()
                of.clear()
                return out

            for k, content in enumerate(batch.column("content")):
                for row in _entries(content.as_buffer(), float_fields):
                    rows.append(row)
                    of.append(k)
                    if len(rows) >= FLUSH_ROWS:
                        yield flush()
            if rows:
                yield flush()
            batch = content = None  # before the next one is read

    return source.mapInArrow(expand, out_type)
