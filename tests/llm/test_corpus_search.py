"""Passage removal, ranked search and token alignment against brute force."""

import math
import os
import random
import re
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from replaysafe.llm import alignment, packing, passages, search

RNG = random.Random(5)
# Made-up texts: few words, so that runs repeat; odd spacing, letters and marks.
WORDS = ["a", "bc", "Déjà", "don't", "x<s>", "<|endoftext|>", "naïve,", "中文字", "🙂", "of", "the", "THE", "12", "½"]
GAPS = [" ", " ", " ", " ", "  ", "\n", "\t ", "\n\n ", "\x0b", "\xa0", "\x1c "]


def odd_text(n):
    return "".join(RNG.choice(WORDS) + RNG.choice(GAPS) for _ in range(n))


TEXTS = [None, "", " ", "  two  ", "▁ mark", "a", "\nstart"] + [odd_text(RNG.randint(0, 60)) for _ in range(60)]
TEXTS += TEXTS[-5:] + [odd_text(3000), "z" * 20_000]


def words_left(rows, size):
    """Each row's words that no run shared with a smaller id covers."""
    split = lambda t: re.findall(r"[^\x20\x09-\x0D]+", t or "")
    rank = lambda i: math.inf if i is None else i
    first = {}
    for i, text in rows:
        w = split(text)
        for k in range(len(w) - size + 1):
            run = tuple(w[k : k + size])
            first[run] = min(first.get(run, math.inf), rank(i))
    out = []
    for i, text in rows:
        w = split(text)
        gone = {j for k in range(len(w) - size + 1) if first[tuple(w[k : k + size])] < rank(i) for j in range(k, k + size)}
        out.append((i, " ".join(x for j, x in enumerate(w) if j not in gone), len(w), len(gone)))
    return out


@pytest.mark.parametrize("size, bucket", [(3, 1 << 30), (5, 200)])
def test_repeated_passages_go(spark, size, bucket):
    rows = [(RNG.choice([None, *range(40)]), t) for t in TEXTS]
    docs = spark.createDataFrame([(i, t, "x", k) for k, (i, t) in enumerate(rows)], "doc_id long, text string, `bucket-id` string, hashes long")
    found = passages.drop_repeated_passages(docs.repartition(3), size, bucket)
    assert found.columns == ["doc_id", "bucket-id", "hashes", "text", "n_words", "n_removed"]
    assert Counter((r.doc_id, r.text, r.n_words, r.n_removed) for r in found.collect()) == Counter(words_left(rows, size))


def best_documents(docs, items, top):
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or ""))
    held = [(i, Counter(terms(t))) for i, t in docs]
    count, total = sum(1 for _, c in held if c), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in items:
        scored = []
        for i, c in held:
            m = 75 + 25 * c.total() * count // max(1, total)
            weight = lambda t: math.floor(1000 * math.log((2 * count + 2) / (2 * df[t] + 1)))
            score = sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if c[t])
            if score:
                scored.append((-score, math.inf if i is None else i))
        out += [(item, k, None if i == math.inf else i, -s) for k, (s, i) in enumerate(sorted(scored)[:top], 1)]
    return out


@pytest.mark.parametrize("block", [1 << 20, 100])
def test_ranked_documents(spark, block):
    docs = [(None if k == 20 else k % 50, t) for k, t in enumerate(TEXTS)]
    items = [(1, "The of 中文字 the"), (2, None), (3, "naïve don't"), (3, "bc"), (4, "unknown"), (5, ""), (None, "12")]
    found = search.rank(
        spark.createDataFrame(docs, "doc_id long, text string").repartition(3), spark.createDataFrame(items, "item_id long, text string"), 7, block
    )
    assert Counter(map(tuple, found.collect())) == Counter(best_documents(docs, items, 7))


def test_search_of_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search.rank(none, items).count() == 0
    assert search.rank(none, items.limit(0)).count() == 0
    assert passages.drop_repeated_passages(none).count() == 0


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def aligned(texts, byte_file, piece_file):
    one = Tokenizer.from_file(byte_file)
    one.encode_special_tokens = True
    other = sentencepiece.SentencePieceProcessor(model_file=piece_file)
    letters = alignment.byte_letters()

    def piece(i):
        name = other.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if other.is_byte(i) else name.replace("▁", " ").encode()

    def ends(sizes):
        return [sum(sizes[: k + 1]) for k in range(len(sizes))]

    found, counts = [], Counter()
    for text in texts:
        a = one.encode(" " + (text or ""), add_special_tokens=False) if text else None
        ids = (a.ids, other.encode(text)) if text else ([], [])
        parts = [bytes(letters[c] for c in one.id_to_token(i)) for i in ids[0]], [piece(i) for i in ids[1]]
        if text and not b"".join(parts[0]) == b"".join(parts[1]) == f" {text}".encode():
            ids, parts = ([], []), ([], [])
        at = [ends([len(p) for p in x]) for x in parts]
        links, j = [], 0
        for k, end in enumerate(at[0]):
            while j < len(at[1]):
                links.append((ids[0][k], ids[1][j]))
                if at[1][j] >= end:
                    j += at[1][j] == end
                    break
                j += 1
        both, groups, last = sorted(set(at[0]) & set(at[1])), [], 0
        for end in both:
            groups.append("|".join(",".join(str(i) for i, e in zip(x, y) if last < e <= end) for x, y in zip(ids, at)))
            last = end
        found.append((len(ids[0]), len(ids[1]), len(both), links, ";".join(groups)))
        counts.update(links)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    return [(n_a, n_b, n, len(x), sum(counts[p] == best[p[1]] for p in x), sum(counts[p] for p in x), g) for n_a, n_b, n, x, g in found]


@pytest.mark.parametrize("index", [1 << 30, 1000])
def test_tokens_aligned(spark, files, index):
    texts = TEXTS[:-1] + ["z" * 500]
    docs = spark.createDataFrame([(k, t, k) for k, t in enumerate(texts)], "doc_id long, text string, part long")
    found = alignment.align(docs.repartition(3), *files, index_bytes=index).orderBy("doc_id")
    assert [tuple(r)[2:] for r in found.collect()] == aligned(texts, *files)


def test_nothing_to_align(spark, files):
    assert alignment.align(spark.createDataFrame([], "doc_id long, text string"), *files).count() == 0


def test_packing_meets_the_given_shares(spark):
    """Three sources of very different size; while all have documents, half of the
    tokens come from the smallest."""
    rows = [(k, k, source, 10) for source, first, n in (("a", 0, 400), ("b", 1000, 3000), ("c", 9000, 600)) for k in range(first, first + n)]
    sizes = spark.createDataFrame(rows, "row_id long, doc_id long, source string, n_tokens long")
    order = packing.mixed_order(sizes, {"a": 0.5}, window=1000)
    early = Counter(r.source for r in order.join(sizes, "row_id").where("position < 6000").collect())
    assert abs(early["a"] / 600 - 0.5) < 0.02 and abs(early["b"] / early["c"] - 5) < 0.5
