"""The n-gram join against a brute-force comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from keyedflow.llm.ngram_join import _describe, _first_lists, _pairs_left, _part_keys, _settled_groups, _shared_lists, linked_documents, most_apart
from keyedflow.llm.stored import Stored
from keyedflow.llm.wordhash import mix


def ngrams(text, size=3):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}


def brute_force(rows, percent=90):
    sets = {i: ngrams(t) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[:n]:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(sets[i]), find(i)) for i in ids}


def invented_corpus(seed=7):
    """Made-up texts: chains of edits, shared passages, and sizes around the class limits."""
    rng = random.Random(seed)
    stock = [f"w{i}" for i in range(400)]
    rows = []
    passage = rng.choices(stock, k=40)
    for length in (1, 2, 3, 8, 11, 12, 13, 21, 30, 60, 90, 140, 400):
        for _ in range(3):
            text = rng.choices(stock, k=length)
            for _ in range(9):
                rows.append(" ".join(text))
                if rng.random() < 0.8:
                    text = list(text)
                    for _ in range(rng.randint(1, 1 + length // 60)):
                        at = rng.randrange(len(text))
                        text[at:at + rng.randint(0, 1)] = [rng.choice(stock)]
    rows += [" ".join(rng.choices(stock, k=rng.randint(5, 60)) + passage) for _ in range(60)]
    star = rng.choices(stock, k=300)
    for k in range(80):
        copy = list(star)
        for _ in range(1 + k % 9):
            copy[rng.randrange(300)] = f"own{rng.random()}"
        rows.append(" ".join(copy))
    rng.shuffle(rows)
    return list(enumerate(rows, start=3))


def result(df):
    return {r[0]: (r[1], r[2]) for r in df.collect()}


def test_equals_brute_force(spark):
    rows = invented_corpus()
    got = result(linked_documents(spark.createDataFrame(rows, "doc_id long, text string")))
    assert got == brute_force(rows)


def test_result_does_not_depend_on_the_round_limit(spark):
    rows = invented_corpus(11)
    got = result(linked_documents(spark.createDataFrame(rows, "doc_id long, text string"), max_rounds=1))
    assert got == brute_force(rows)


def test_odd_rows(spark):
    long_text = "a b c d " * 50_000
    rows = [(1, None, "x"), (2, "", None), (3, " \t\n", "x"), (4, "One two", "x"), (5, "oNE\vtwo ", "x"),
            (6, "É b c", "x"), (7, "é b c", "x"), (8, long_text, "x"), (8, long_text, "x"), (None, "one two", "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    got = sorted((tuple(r) for r in linked_documents(df).collect()), key=str)
    assert got == sorted([(1, 0, 1), (2, 0, 2), (3, 0, 3), (4, 1, 4), (5, 1, 4), (6, 1, 6), (7, 1, 7),
                          (8, 4, 8), (8, 4, 8), (None, 1, None)], key=str)
    assert linked_documents(df.limit(0)).collect() == []


def test_frequent_edits_do_not_pair_all_sets(spark):
    """Made-up sets of 100 n-grams, each with 5 differences of its own and 7 drawn from only 40."""
    rng = random.Random(5)
    frequent = [rng.sample(range(40), 7) for _ in range(120)]
    diffs = [[*d, *range(100 + 5 * s, 105 + 5 * s)] for s, d in enumerate(frequent + frequent[:20])]
    rows = [(1, s, 100, False, 90, 111, d) for s, d in enumerate(diffs)]
    group = spark.createDataFrame(rows, "hub long, s long, n long, settled boolean, low long, high long, diff array<long>")
    pairs = {(r.s, r.s2) for r in _pairs_left(group, 90, Stored(spark, "pairs-left")).collect()}
    links = {(a, b) for a, x in enumerate(diffs) for b, y in enumerate(diffs) if a != b and 190 * len(set(x) ^ set(y)) <= 2000}
    assert len(links) >= 40
    assert links <= pairs
    assert len(pairs) < len(diffs) ** 2 / 5


@pytest.mark.parametrize("percent", [30, 50, 60, 75, 80, 90, 97])
def test_linked_sets_share_an_index_list(percent):
    """Made-up pairs of sets that link with as few n-grams in common as a link allows."""
    rng = np.random.default_rng(percent)
    pairs = 0
    for n in [*range(1, 70), 127, 128, 255, 256, 300, 511, 512, 1000]:
        for m in {n, (n + 100 * n // percent) // 2, 100 * n // percent}:
            both = -(-percent * (n + m) // (100 + percent))
            if both > n or n + m == 2 * both:
                continue
            assert n + m - 2 * both <= most_apart(n, percent)
            tokens = rng.integers(0, 1 << 64, n + m - both, dtype=np.uint64)
            x, y = np.sort(tokens[:n]), np.sort(tokens[n - both:])
            assert set(_part_keys(x, mix(x), percent)) & set(_part_keys(y, mix(y), percent)), (n, m)
            pairs += 1
    assert pairs > 50


def test_frequent_ngrams_bring_no_sets_together(spark):
    """Made-up texts of only 20 different words: they share most n-grams with others, but none are alike."""
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choices("abcdefghijklmnopqrst", k=150))) for i in range(400)]
    known = spark.createDataFrame(rows, "id long, text string").mapInArrow(
        lambda b: _describe(b, 3, 90), "id long, n long, s long, keys array<long>")
    assert known.where("size(keys) > 0").count() == 400
    assert _first_lists(known).count() == 0


def test_sets_near_one_hub_are_not_compared_again(spark):
    """Lists 1 and 2 hold sets near hub 9; list 1 also holds two others."""
    lists = spark.createDataFrame([(1, s, True) for s in (1, 2, 3, 4, 5)] + [(2, s, True) for s in (1, 2, 3, 9)],
                                  "g long, s long, far boolean")
    near = spark.createDataFrame([(1, 9), (2, 9), (3, 9), (1, 4)], "s long, hub long")
    left = {tuple(r) for r in _shared_lists(_settled_groups(lists, near)).select("g", "s", "far").collect()}
    assert left == {(1, 1, False), (1, 2, False), (1, 3, False), (1, 4, True), (1, 5, True)}
