"""Counts of a text's words, symbols and repeats."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from replaysafe.llm.arrow import schema_with, slices

BLANKS = " \t\n\r\x0b\x0c"
SYMBOLS = "#*$%&|<>"
SHINGLE = 5
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def window_hashes(words: list[bytes], size: int = SHINGLE) -> np.ndarray:
    """A 64-bit hash for each run of ``size`` words, equal for equal runs within
    one process."""
    each = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    n = max(0, len(words) - size + 1)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = (out ^ (out >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + each[k : k + n]
    return out


def repeated_words(words: list[bytes], size: int = SHINGLE) -> int:
    """Words that lie in a run of ``size`` words found twice or more."""
    if len(words) <= size:
        return 0
    _, which, counts = np.unique(window_hashes(words, size), return_inverse=True, return_counts=True)
    again = counts[which] > 1
    if not again.any():
        return 0
    covered = np.zeros(len(words), bool)
    for k in range(size):
        covered[k : k + len(again)] |= again
    return int(covered.sum())


def count_text(text: str | None) -> tuple[int, int, int, int, int]:
    """The values of COUNTS. Words are what ASCII white space separates; a null
    or empty text has none."""
    if not text:
        return 0, 0, 0, 0, 0
    words = text.encode().split()
    lines = [x for x in text.split("\n") if x.strip(BLANKS)]
    return (
        len(words), len(text) - sum(map(text.count, BLANKS)), sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)), repeated_words(words),
    )


def count_texts(docs: DataFrame) -> DataFrame:
    """``docs`` with its ``text`` replaced by the columns of COUNTS."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = np.array([count_text(t) for t in batch.column("text").to_pylist()], np.int64).reshape(-1, len(COUNTS))
            names = [n for n in batch.schema.names if n != "text"]
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), *map(pa.array, found.T.copy())], names=[*names, *COUNTS])

    rest = docs.drop(*COUNTS)
    return rest.mapInArrow(count, schema_with(rest, ("text",), **dict.fromkeys(COUNTS, "long")))
