"""Records of archive members, parsed one at a time.

A member is one JSON array of objects. It is unpacked and parsed as a stream: one that
fits in a step is parsed at once, and of a longer one memory holds one record. Whether a member is good is known only
at its end; ``check`` therefore reads it to the end first and counts its records, and
``read_records`` reads the members that were chosen again. Both use the same parser,
so a good member never yields fewer records than were counted: a difference stops
the task.

Numbers keep the spelling they have in the JSON text.
"""

from __future__ import annotations

import codecs
import json
import re
import sys
from collections.abc import Iterator, Sequence

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from replaysafe.operators import zips
from replaysafe.operators.joins import join_small
from replaysafe.schemas import ORDER_SCHEMA

#: Bytes unpacked at once, and text of records sent on at once.
STEP, FLUSH_BYTES = 1 << 20, 4 << 20
#: Bytes of archives in a partition. A Python worker can be sent that much at once.
PART_BYTES = 16 << 20
_BLANK = re.compile(r"[ \t\n\r]*")
_REAL = (float, type(None))

# Tasks get this module's functions by value, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(zips)


class Number(str):
    """A number as it is spelled."""


class Fraction(Number):
    """A number with a fraction or an exponent, NaN or Infinity."""


class NotAnArray(Exception):
    """The text is one JSON value, but no array."""


class JsonText:
    """JSON text that is read from ``stream`` as far as parsing has come.

    Numbers are a :class:`Number`; with ``spelled`` false, a :class:`Fraction` is a float."""

    def __init__(self, stream, step: int = STEP, spelled: bool = True):
        self.stream, self.step = stream, step
        self.decode = codecs.getincrementaldecoder("utf-8")().decode
        kind = Fraction if spelled else None
        self.scan = json.JSONDecoder(parse_float=kind, parse_int=Number, parse_constant=kind).raw_decode
        self.text, self.at, self.size, self.ended = "", 0, 0, False
        while not self.text and self.more():
            pass
        self.text = self.text.removeprefix("\ufeff")

    def more(self) -> bool:
        """Read on, at least as much as is waiting to be parsed."""
        if self.ended:
            return False
        raw = self.stream.read(max(self.step, len(self.text) - self.at))
        self.size += len(raw)
        self.ended = not raw
        self.text, self.at = self.text[self.at :] + self.decode(raw, self.ended), 0
        return True

    def next(self) -> str:
        """The next character that is not blank, or '' at the end; not consumed."""
        while True:
            self.at = _BLANK.match(self.text, self.at).end()
            if self.at < len(self.text) or not self.more():
                return self.text[self.at : self.at + 1]

    def value(self):
        self.next()
        while True:
            try:
                found, end = self.scan(self.text, self.at)
            except json.JSONDecodeError as e:
                cut_off = e.msg.startswith("Unterminated") or e.pos >= len(self.text) - 16
                if cut_off and self.more():
                    continue
                raise
            if end < len(self.text) or isinstance(found, (dict, list)) or not self.more():
                self.at = end
                return found

    def _short_array(self) -> list | None:
        """The array that starts here, if all text is read in one step and it has no fault."""
        if self.size >= self.step or not self.more() or not self.ended:
            return None
        try:
            found, self.at = self.scan(self.text, self.at)
            return found
        except (ValueError, RecursionError):
            return None

    def elements(self) -> Iterator[list]:
        """The elements of the array that the text must be, with nothing after it, in
        lists of one or more."""
        if self.next() != "[":
            self.value()
            if self.next():
                raise ValueError("text after the first value")
            raise NotAnArray
        if (found := self._short_array()) is not None:
            yield found
            if self.next():
                raise ValueError("text after the array")
            return
        self.at += 1
        if self.next() == "]":
            self.at += 1
        else:
            while True:
                yield [self.value()]
                mark = self.next()
                self.at += 1
                if mark == "]":
                    break
                if mark != ",":
                    raise ValueError("no comma between elements")
        if self.next():
            raise ValueError("text after the array")


def _check_text(text: JsonText, float_fields: Sequence[str]) -> tuple[str | None, int]:
    n, objects, typed = 0, True, True
    try:
        for found in text.elements():
            n += len(found)
            if not all(type(x) is dict for x in found):
                objects = False
            elif not all(type(x.get(f)) in _REAL for f in float_fields for x in found):
                typed = False
    except UnicodeDecodeError:
        raise
    except NotAnArray:
        return "not_array", 0
    except (ValueError, RecursionError):
        while text.more():  # what follows may show that it is no text at all
            text.text = ""
        return "not_json", 0
    if not objects or not typed:
        return ("bad_type" if objects else "bad_element"), 0
    return None, n


def check(name: str, stream, float_fields: Sequence[str], step: int = STEP) -> tuple[str | None, int]:
    """Why the member ``name`` is bad, or None, and its number of records. The
    reasons are listed in :mod:`replaysafe.operators.archives`. Errors of
    ``stream`` are passed on."""
    if name.endswith("/"):
        return "directory", 0
    text = None
    try:
        text = JsonText(stream, step, spelled=False)
        if not text.size:
            return "empty", 0
        return _check_text(text, float_fields)
    except UnicodeDecodeError:
        while stream.read(step):  # to the end, where its checksum is compared
            pass
        return "not_utf8", 0


def json_text(value) -> str | None:
    """A value of a text field: text as it is, anything else as JSON."""
    return value if value is None else storable(value if type(value) is str else _json(value))


def _column(values: list, real: bool) -> list:
    """The values of one field as they are sent on."""
    if real:
        return [v if v is None else float(v) for v in values]
    return [v if type(v) is str and v.isascii() else json_text(v) for v in values]


def storable(text: str) -> str:
    """``text`` as UTF-8 can hold it: an escape of half a surrogate pair becomes '?'."""
    return text if text.isascii() else text.encode("utf-8", "replace").decode("utf-8")


def _json(value) -> str:
    if isinstance(value, Number):
        return str(value)
    if isinstance(value, dict):
        return "{" + ",".join(f"{_json(k)}:{_json(v)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(_json, value)) + "]"
    return json.dumps(value, ensure_ascii=False)


def partitions_for(deliveries: DataFrame, most: int = PART_BYTES) -> int:
    """How many partitions hold at most ``most`` bytes of archives each on average, and
    keep all cores busy."""
    length = F.col("length") if "length" in deliveries.columns else F.octet_length("content")
    size = deliveries.agg(F.sum(length)).first()[0] or 0
    return max(deliveries.sparkSession.sparkContext.defaultParallelism, -(-size // most))


def read_records(
    deliveries: DataFrame,
    chosen: DataFrame,
    keys: Sequence[str],
    carry: Sequence[str] = (),
    record_schema: T.StructType = ORDER_SCHEMA,
) -> DataFrame:
    """The records of the ``chosen`` members, a row each: ``carry``, then the fields.

    ``chosen`` names members of ``deliveries`` by ``keys`` and ``member``, with
    ``n_records``, which must be right, and the columns ``carry``; a member chosen
    twice is read twice. Only archives with a chosen member are opened. A missing
    field is null, a repeated one keeps its last value, others are ignored. Values
    of other types than the field's become text or, if that fails, null.
    """
    import numpy as np
    import pyarrow as pa
    from pyspark.sql.pandas.types import to_arrow_schema

    keys, carry, fields = list(keys), list(carry), record_schema.fields
    floats = [isinstance(f.dataType, (T.DoubleType, T.FloatType)) for f in fields]
    raw = T.StructType([T.StructField(f.name, T.DoubleType() if real else T.StringType()) for f, real in zip(fields, floats)])
    carried = T.StructType([chosen.schema[c] for c in carry])
    out_type = T.StructType([*carried.fields, *raw.fields])
    arrow = to_arrow_schema(out_type)
    per_archive = chosen.groupBy(*keys).agg(F.collect_list(F.struct(*{"member", "n_records", *carry})).alias("_chosen"))
    rows = join_small(deliveries.select(*keys, "content"), per_archive, keys, parts=lambda: partitions_for(deliveries))
    rows = rows.select("content", "_chosen")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns: list[list] = [[] for _ in fields]
        given: list[list] = [[] for _ in carry]  # values of a member, which all its records get
        counts: list[int] = []  # records of each member

        def flush() -> pa.RecordBatch:
            of = pa.array(np.repeat(np.arange(len(counts)), counts))
            repeated = [pa.array(c, f.type).take(of) for c, f in zip(given, arrow)]
            found = [pa.array(c, f.type) for c, f in zip(columns, list(arrow)[len(carry) :])]
            for c in (*given, *columns, counts):
                c.clear()
            return pa.RecordBatch.from_arrays([*repeated, *found], schema=arrow)

        waiting = 0  # bytes whose records were not sent on yet
        for batch in batches:
            for content, wanted in zip(batch.column("content"), batch.column("_chosen")):
                archive = zips.open_archive(content.as_buffer())
                for member in wanted.as_py():
                    n = taken = 0
                    with archive.open(member["member"]) as stream:
                        text = JsonText(stream)
                        for found in text.elements():
                            counts.append(len(found))
                            for column, c in zip(given, carry):
                                column.append(member[c])
                            for column, f, real in zip(columns, fields, floats):
                                column.extend(_column([r.get(f.name) for r in found], real))
                            n += len(found)
                            waiting, taken = waiting + text.size - taken, text.size
                            if waiting >= FLUSH_BYTES:
                                waiting = 0
                                yield flush()
                    if n != member["n_records"]:
                        raise ValueError(f"{member['member']}: {n} records, {member['n_records']} were counted")
            archive = content = wanted = batch = None  # before the next one is read
        yield flush()

    found = rows.mapInArrow(read, out_type)
    typed = [F.col(f.name) if f.dataType == r.dataType else F.col(f.name).try_cast(f.dataType).alias(f.name) for f, r in zip(fields, raw)]
    return found.select(*carry, *typed)
