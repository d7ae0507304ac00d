"""Exact encoding with a ``tokenizers`` file, for use inside tasks.

White space separates words for good in the tokenizers accepted here, so a text's
ids are those of its words, one after another. Texts are split, and their words
numbered, as Arrow columns; each distinct word goes through the library once and
is then looked up. The dictionary of words outlives a task, because Spark reuses
its Python workers. It has two generations: when the recent one is full it becomes
the older one, and an older word that is met again is recent again. So rare words
leave, frequent ones stay, and the dictionary's size has a fixed bound.
"""

from __future__ import annotations

import re
import sys
import types
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Bytes of one token id in a column of ids (little-endian, unsigned).
ID_BYTES = 4
#: Words in one generation and the longest one kept: together about 60 MB.
MAX_WORDS, LONGEST = 300_000, 48
#: Characters encoded at once: the columns of their words take twenty times as much.
STEP_CHARS = 1 << 20
SPACE = re.compile("[\t\n\r ]")
#: The last letter that all libraries put in lower case alike; U+0130 is the exception.
LAST_PLAIN = "ž"
#: Runs of characters that are normal (NFC) as they stand, without odd white space.
PLAIN = r"^[\x21-\x7e\xa1-\xa7\xa9-\xac\xae\xb0-\xb3\xb5-\xb7\xb9-\x{12f}\x{131}-\x{148}\x{14a}-\x{17e}]*$"
#: What stands alone within a word: contractions, runs of marks, and digits.
APART = r"('s|'t|'re|'ve|'m|'ll|'d|[^\p{L}\p{N}]+|\p{N})"
#: Texts with all of these, to see whether a tokenizer splits words so.
PROBES = [
    "Don't I'LL we'Ve 'Sam.'s", "x1²y--(z)!?", "ÀÉîoł Žanna·ª",
    "".join(map(chr, range(33, 127))), "".join(map(chr, range(0xC0, 0x130))),
]


class RecentWords:
    """The ids of words met lately."""

    def __init__(self, size: int = MAX_WORDS):
        self.size = size
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def look_up(self, words: list[str], learn) -> list[bytes]:
        found = list(map(self.recent.get, words))
        for k, ids in enumerate(found):
            if ids is None:
                word = words[k]
                ids = self.older.get(word)
                found[k] = ids = learn(word) if ids is None else ids
                if len(word) <= LONGEST:
                    self.recent[word] = ids
            if len(self.recent) >= self.size:
                self.older, self.recent = self.recent, {}
        return found


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids.

    ``spec`` is the JSON text of a tokenizer file. The result equals
    ``Tokenizer.encode(text, add_special_tokens=False)`` without truncation or
    padding. Null and empty texts have no ids.
    """

    def __init__(self, spec: str):
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        if self.whole("a b\n.") != self.whole("a") + self.whole("b") + self.whole("."):
            raise ValueError("this tokenizer keeps white space, so texts cannot be encoded word by word")
        self.plain = bool(self.tokenizer.normalizer and self.tokenizer.pre_tokenizer)
        self.words = RecentWords()
        if self.plain and self.encode(PROBES) != list(map(self.whole, PROBES)):
            self.plain, self.words = False, RecentWords()

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        out, start, size = [], 0, 0
        for end, text in enumerate(texts, 1):
            size += len(text or "")
            if size >= STEP_CHARS or end == len(texts):
                out += self._encode(texts[start:end])
                start, size = end, 0
        return out

    def _encode(self, texts: list[str | None]) -> list[bytes]:
        split = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()).fill_null(""))
        pieces = split.flatten().dictionary_encode()
        words = pc.ascii_split_whitespace(self._apart(pieces.dictionary))
        distinct = words.flatten().dictionary_encode()
        ids = pa.array(self.words.look_up(distinct.dictionary.to_pylist(), self._word), pa.large_binary())
        ids, ends = _joined(ids, distinct.indices, words.offsets)
        ids = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends), ids])
        ids, ends = _joined(ids, pieces.indices, split.offsets)
        whole = memoryview(ids)
        return [bytes(whole[a:b]) for a, b in zip(ends.tolist(), ends[1:].tolist())]

    def _apart(self, pieces: pa.Array) -> pa.Array:
        """``pieces`` in lower case with blanks between words, or as they are
        where the library has to see them whole: odd letters, special tokens."""
        if not self.plain:
            return pieces
        plain = pc.and_not(pc.match_substring_regex(pieces, PLAIN), pc.match_substring(pieces, "<|"))
        return pc.if_else(plain, pc.replace_substring_regex(pc.utf8_lower(pieces), APART, r" \1 "), pieces)

    def _word(self, word: str) -> bytes:
        """Plain letters are put to the model at once: the library's normalizer
        would only pass them on."""
        if not self.plain or not word.isalpha() or max(word) > LAST_PLAIN:
            return self.whole(word)
        parts = [word] if word.isascii() else [p for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(word)]
        return array("I", [t.id for p in parts for t in self.tokenizer.model.tokenize(p)]).tobytes()


def _joined(values: pa.Array, numbers: pa.Array, offsets: pa.Array) -> tuple[pa.Buffer, np.ndarray]:
    """The bytes of ``values`` in the order of ``numbers``, and where the lists
    that ``offsets`` cuts these into begin and end among them."""
    taken = values.take(numbers)
    if not len(taken):
        return pa.py_buffer(b""), np.zeros(len(offsets), np.int64)
    ends = np.frombuffer(taken.buffers()[1], np.int64, len(taken) + 1)
    return taken.buffers()[2] or pa.py_buffer(b""), ends[offsets.to_numpy()]


def worker_encoder(spec: str) -> WordEncoder:
    """The encoder of this Python worker for ``spec``, made at first use.

    It is kept in a module of its own, since this one is sent anew with every
    task.
    """
    kept = sys.modules.setdefault("_replaysafe_encoders", types.ModuleType("_replaysafe_encoders")).__dict__
    if spec not in kept:
        kept[spec] = WordEncoder(spec)
    return kept[spec]


def read_spec(path: str) -> str:
    """A tokenizer file's text. Jobs broadcast it, so only the driver needs the file."""
    with open(path, encoding="utf-8") as f:
        return f.read()
