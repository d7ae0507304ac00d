"""Which fields and value types arrive in JSON members, whatever the declared schema.

Each task counts the fields of the members it reads, so only counts are shuffled. A
member counts whole or not at all: it must be one JSON array of objects.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import chain

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replaysafe.operators import decode, zips
from replaysafe.schemas import ORDER_SCHEMA

# Tasks get this module's functions by value, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def json_type(value) -> str:
    """The JSON type of a parsed value. NaN and Infinity are decimals."""
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, decode.Fraction):
        return "decimal"
    if isinstance(value, decode.Number):
        return "integer"
    return {str: "text", dict: "object", list: "array"}[type(value)]


def count_fields(stream, declared: Sequence[str]) -> Counter:
    """Objects of one member per (field, type); empty if it is no array of objects."""
    found, objects = Counter(), 0
    try:
        for element in chain.from_iterable(decode.JsonText(stream).elements()):
            if not isinstance(element, dict):
                return Counter()
            objects += 1
            found.update((decode.storable(field), json_type(value)) for field, value in element.items())
    except (*zips.UNREADABLE, ValueError, decode.NotAnArray):
        return Counter()
    for field in declared:
        absent = objects - sum(n for (name, _), n in found.items() if name == field)
        if absent:
            found[field, "missing"] = absent
    return found


def field_types(deliveries: DataFrame, declared: Sequence[str] = tuple(ORDER_SCHEMA.names)) -> DataFrame:
    """Per field and type of its values: how many objects hold it (n_records) and the
    lowest and highest ``modificationTime`` of their deliveries (first_seen, last_seen).
    Objects without a ``declared`` field count under the type 'missing'. A key that is
    repeated in an object counts once, with its last value."""
    import pyarrow as pa

    declared = list(declared)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, time in zip(batch.column("content"), batch.column("modificationTime")):
                try:
                    archive = zips.open_archive(content.as_py())
                except (*zips.UNREADABLE, ValueError):
                    continue
                found = Counter()
                for name in archive.last:
                    if name.endswith("/"):
                        continue
                    try:
                        with archive.open(name) as stream:
                            found.update(count_fields(stream, declared))
                    except zips.UNREADABLE:
                        continue
                if found:
                    names, types = zip(*found)
                    times = pa.array([time.as_py()] * len(found), batch.schema.field("modificationTime").type)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(names), pa.array(types), pa.array(found.values(), pa.int64()), times],
                        names=["field", "json_type", "n", "modificationTime"],
                    )

    counted = deliveries.select("modificationTime", "content").mapInArrow(
        count, "field string, json_type string, n long, modificationTime timestamp"
    )
    return counted.groupBy("field", "json_type").agg(
        F.sum("n").alias("n_records"), F.min("modificationTime").alias("first_seen"), F.max("modificationTime").alias("last_seen")
    )
