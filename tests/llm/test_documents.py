import random
import re
from collections import Counter

import pytest

from replaysafe.llm import components, fingerprints, language, line_dedup, near_duplicates, outliers, quality
from replaysafe.llm.statistics import count_text

RNG = random.Random(7)
WORDS = ["".join(RNG.choice("abcdefgh") for _ in range(RNG.randint(2, 8))) for _ in range(400)]


def prose(n):
    return " ".join(RNG.choice(WORDS) for _ in range(n))


def test_common_lines_go(table):
    lines = ["Shared  line", " shared  LINE\t", "own", ""]
    docs = table((0, None), (1, ""), *[(i, f"{lines[i % 2]}\n{lines[2]}{i}\n\n{lines[0]}") for i in range(2, 14)], (14, "Shared line"))
    want = {0: ("", 1, 0), 1: ("", 1, 0), 14: ("Shared line", 1, 0)} | {i: (f"own{i}\n", 4, 2) for i in range(2, 14)}
    for limit in (1 << 20, 0):  # the whole index in each task, and in shards
        found = line_dedup.drop_common_lines(docs.withColumnRenamed("n_chars", "n_lines"), index_bytes=limit, shard_lines=1)
        assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in found.collect()} == want
    assert line_dedup.drop_common_lines(table()).count() == 0


def test_counts_equal_brute_force():
    for text in (None, "", "a", prose(40) + "\n" + prose(3) + "\n \n \n", "x y z u v w " * 4 + "#|", "l\nl\n l\nl"):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        covered = {j for i, r in enumerate(runs) if Counter(runs)[r] > 1 for j in range(i, i + 5)}
        full = [x for x in (text or "").split("\n") if x.strip(" ")]
        assert count_text(text) == (len(words), sum(map(len, words)), (text or "").count("#") + (text or "").count("|"), len(full) - len(set(full)), len(covered))


def test_outliers_go_and_plain_texts_stay(table):
    rows = [(i, prose(60 + i % 90), "en", None if i % 2 else "s") for i in range(240)]
    odd = [(1000 + i, " ".join(w + "$$$" for w in prose(80).split()), "en", "s") for i in range(8)]
    found = {r.doc_id: r for r in outliers.judge(table(*rows, *odd, (2000, None), (2001, ""))).collect()}
    assert all(found[i].kept for i in range(240))
    assert not any(found[i].kept for i in [*range(1000, 1008), 2000, 2001])
    assert found[2000].base_failed and found[2000].distance is None
    assert outliers.judge(table()).count() == 0


def test_estimates_change_smoothly_with_the_size_of_a_source(table):
    # Made-up sources: "s" writes longer words than the rest of its language.
    rest = [(1000 + i, prose(80), "en", "t") for i in range(300)]
    long = [(i, " ".join(w + "ab" for w in prose(80).split()), "en", "s") for i in range(101)]
    far = []
    for n in (20, 99, 100):
        found = {r.doc_id: r.distance for r in outliers.judge(table(*rest, *long[:n])).collect()}
        far.append(sum(found[i] for i in range(20)) / 20)
    assert far[0] > 1.5 * far[1] and abs(far[1] - far[2]) < 0.1 * far[1]


def links(sets, least=0.75):
    group = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and len(sets[a] & sets[b]) >= least * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return group


def test_near_duplicates_equal_brute_force(table):
    base = prose(120).split()
    texts = [None, "", " \n", "two words", "Two  WORDS"]
    for _ in range(60):  # copies of one text with more or fewer changes
        words = list(base)
        for k in RNG.sample(range(120), RNG.randint(0, 9)):
            words[k] = RNG.choice(WORDS)
        texts.append(" ".join(words))
    texts += [" ".join(base[:60]) + " " + prose(60) for _ in range(20)]  # one passage in unlike texts
    split = [(t or "").lower().split() for t in texts]
    sets = {i: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set() for i, w in enumerate(split)}
    found = near_duplicates.group(table(*enumerate(texts))).collect()
    want = links(sets)
    assert {r.doc_id: (r.component_id, r.n_shingles, r.kept) for r in found} == {i: (want[i], len(sets[i]), want[i] == i) for i in sets}
    assert near_duplicates.group(table()).count() == 0


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(50)] + [(100, 101), (102, 101), (7, 7)]
    found = components.components(spark.createDataFrame(chain, "a long, b long"))
    assert dict(found.collect()) == {i: 0 for i in range(51)} | {i: 100 for i in (100, 101, 102)}


def test_fingerprints(table):
    long = prose(300)
    rows = [(0, None), (1, ""), (2, "one two"), (3, long), (4, long), (5, prose(300)), (6, "one two")]
    found = {r.doc_id: r for r in fingerprints.compare_edited(table(*rows)).collect()}
    assert found[3].fingerprint == found[4].fingerprint != found[5].fingerprint
    assert found[2].fingerprint == found[6].fingerprint
    assert found[4].near_next == 1 and found[5].near_next < 0.1 and 0.3 < found[3].near_edited < 0.9
    assert found[0].edited == "" and found[0].near_edited == 1
    for i, text in rows:
        following = dict(rows)[(i - 1) % 7] or ""
        third = len(text or "") // 3
        assert found[i].edited == (text or "")[: len(text or "") - third] + following[:third]
    assert fingerprints.compare_edited(table()).count() == 0


def test_language_on_held_out_texts(table):
    # Two made-up languages that differ in their syllables.
    def say(lang):
        return " ".join("".join(RNG.choice(["ka", "to", "mi"] if lang == "aa" else ["esh", "ur", "ol"]) for _ in range(3)) for _ in range(30))

    rows = [(i, say(("aa", "bb")[i % 2]), ("aa", "bb")[i % 2]) for i in range(200)]
    network = language.fit(table(*rows[:120], (900, None, "aa"), (901, "x", None)), epochs=4)
    found = {r.doc_id: r for r in language.identify(table(*rows[120:], (900, None), (901, "12 !")), network).collect()}
    assert sum(found[i].lang_pred == lang for i, _, lang in rows[120:]) >= 78
    assert (found[900].lang_pred, found[901].lang_pred, found[901].score) == ("und", "und", 0)
    assert language.fit(table()) is None and language.identify(table(), None).count() == 0


def test_rare_languages_are_learnt_and_copies_count_once(table):
    # Made-up labels: "aa" is common, "bb" rare, and half of "cc" is one text.
    common, rare, copied = [prose(60) for _ in range(600)], [prose(60) for _ in range(6)], [prose(60) for _ in range(30)]
    rows = [*((t, "aa") for t in common), *((t, "bb") for t in rare), *((t, "cc") for t in copied + copied[:1] * 300)]
    docs = table(*[(i, *r) for i, r in enumerate(rows)])
    found = language.choose(docs, sample=20).collect()
    assert Counter(r.lang for r in found) == {"aa": 20, "bb": 6, "cc": 20}
    assert len({(r.lang, r.text) for r in found}) == 46
    assert language.fit(docs, sample=1, epochs=1).languages == ["aa", "bb", "cc"]


def test_quality_rules_on_held_out_texts(spark, table):
    rows = [(i, prose(50) if i % 3 else " ".join(w + "&&&" for w in prose(50).split())) for i in range(240)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(160)] + [(500, None)], "doc_id long, label int")
    model = quality.fit(table(*rows), labels)
    found = {r.doc_id: r.score for r in quality.score(table(*rows[160:], (500, None)), model).collect()}
    assert all((found[i] >= 0.3) == (i % 3 > 0) for i in range(160, 240)) and 0 <= found[500] <= 1
    assert quality.fit(table(), labels).score is not None
    assert quality.score(table(), model).count() == 0


def test_near_duplicates_refuse_low_similarity(table):
    with pytest.raises(ValueError):
        near_duplicates.group(table(), 0.5)
