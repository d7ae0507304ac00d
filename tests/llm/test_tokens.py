import io
import random
import struct

import numpy as np
import pytest
from tokenizers import Tokenizer

from replaysafe.llm import bpe, packing, token_files
from replaysafe.llm.tokens import WordEncoder, read_spec
from replaysafe.storage import new_work_dir

# Made-up texts: case, marks, contractions, accents, unusual blanks, special tokens and a run without blanks.
TEXTS = [
    None, "", " \n\t ", "Hello, World!", "don't  we'LL see it", "été 中文 123", "<|endoftext|>a <|ENDOFTEXT|>",
    "abcab" * 90, "Hello, World!", "\U0001f600\x00\x1c!!'s",
]


def expected(tokenizer, text):
    return np.array(Tokenizer.from_file(tokenizer).encode(text or "", add_special_tokens=False).ids, "<u4").tobytes()


@pytest.fixture()
def documents(table):
    return table(*enumerate(TEXTS), (None, "no id"))


def test_words_encode_as_whole_texts(tokenizer):
    found = WordEncoder(read_spec(tokenizer)).encode(TEXTS)
    assert found == [expected(tokenizer, t) for t in TEXTS]


def test_halves_join_to_the_whole_text(tokenizer):
    encoder, rng = WordEncoder(read_spec(tokenizer)), random.Random(3)
    for alphabet in (["th", "e", "re", "a"], ["a"], ["!", "'", "s", "ll", "t"], ["<|endoftext|>", "é", "中", " ", "1", "X"]):
        for _ in range(25):
            text = "".join(rng.choice(alphabet) for _ in range(rng.randint(60, 500)))
            size = rng.choice([7, 50, 133])
            parts = [bpe.Part.of(encoder, text[k : k + size]) for k in range(0, len(text), size)]
            assert bpe.join_parts(parts, encoder.tokenizer).ids == encoder.whole(text)


def test_encode_and_decode(documents, tokenizer):
    rows = bpe.decode(bpe.encode(documents, tokenizer, part=50), tokenizer).collect()
    known = Tokenizer.from_file(tokenizer)
    assert len(rows) == len(TEXTS) + 1
    for r in rows:
        text = "no id" if r.doc_id is None else TEXTS[r.doc_id]
        assert bytes(r.ids) == expected(tokenizer, text)
        assert r.decoded == known.decode(np.frombuffer(r.ids, "<u4").tolist(), skip_special_tokens=False)


def test_token_files_round_trip(spark, documents, tokenizer):
    folder = new_work_dir(spark, "test")
    files = token_files.write_token_files(documents, folder, tokenizer, end_id=2)
    rows = sorted(token_files.read_token_files(spark, folder, files).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, *range(len(TEXTS))]
    before = 0
    for r in rows:
        text = "no id" if r.doc_id is None else TEXTS[r.doc_id]
        assert (bytes(r.ids), r.start) == (expected(tokenizer, text) + struct.pack("<I", 2), before)
        before += r.n_tokens
    assert [r.doc_id for r in token_files.read_token_files(spark, folder, files, [7]).collect()] == [7]


def test_damaged_frame_is_refused():
    out = io.BytesIO()
    writer = token_files.TokenFileWriter(out)
    writer.add(1, bytes(4000))
    writer.finish()

    class Source(io.BytesIO):
        def size(self):
            return len(self.getvalue())

    assert token_files.TokenFile(Source(out.getvalue())).read(0) == bytes(4000)
    damaged = bytearray(out.getvalue())
    damaged[8] ^= 1
    with pytest.raises(Exception):
        token_files.TokenFile(Source(bytes(damaged))).read(0)


def test_empty_tables(spark, table, tokenizer):
    assert bpe.encode(table(), tokenizer).count() == 0
    assert packing.pack(table(), tokenizer).count() == 0
    folder = new_work_dir(spark, "test")
    assert token_files.read_token_files(spark, folder, token_files.write_token_files(table(), folder, tokenizer)).count() == 0


def test_packing_is_gapless_whole_and_mixed(table, tokenizer):
    rows = [(i, "word " * (i % 37), "en", "big" if i % 3 else None) for i in range(400)] + [(400, None), (5, "word word")]
    found = packing.pack(table(*rows), tokenizer, end_id=1, sequence=64, window=512).collect()
    sequences = {}
    for p in found:
        assert len(p.ids) == 4 * p.length
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length, p.doc_id))
    sizes = []
    for k in range(len(sequences)):
        end = 0
        for offset, length, _ in sorted(sequences[k]):
            assert offset == end
            end += length
        sizes.append(end)
    assert set(sizes[:-1]) == {64} and sum(sizes) == sum(i % 37 + 1 for i in range(400)) + 1 + 3
    # In each eight sequences (a window) every source is within two long documents of its share.
    big = [sum(n for _, n, d in sequences[k] if d is not None and d < 400 and d % 3) for k in range(len(sizes))]
    share = sum(big) / sum(sizes)
    for k in range(0, len(sizes) - 8, 8):
        assert abs(sum(big[k : k + 8]) - share * 512) <= 4 * 37


def test_memory_of_encoding_does_not_grow_with_the_number_of_texts(tokenizer):
    import pyarrow as pa

    encoder, usual = WordEncoder(read_spec(tokenizer)), pa.default_memory_pool()
    text = "a made-up line of words " * 5_000
    taken = []
    for n in (10, 80):
        pool = pa.proxy_memory_pool(usual)
        pa.set_memory_pool(pool)
        try:
            assert encoder.encode([text] * n) == [encoder.whole(text)] * n
        finally:
            pa.set_memory_pool(usual)
        taken.append(pool.max_memory())
    assert taken[1] < 2 * taken[0]
