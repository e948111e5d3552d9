"""The corpus operators on small made-up rows, against brute force, round trips and held-out labels."""

import base64
import hashlib
import os
import random
import re
import tempfile

import numpy as np
from pyspark.sql import functions as F

from keyedflow.llm import archives, language, mixing, pseudonyms, quality, toxicity, vector_search
from keyedflow.llm.components import connected
from keyedflow.llm.fingerprints import add_fingerprint, likeness
from keyedflow.llm.stored import Stored

KEY = "test"


def read(spark, data_root, scale, table):
    return spark.read.parquet(os.path.join(data_root, scale, f"{table}.parquet"))


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    roots = {r["node"]: r["root"] for r in
             connected(spark.createDataFrame(links, "a long, b long"), Stored(spark, "test")).collect()}
    assert len({roots[i] for i in range(41)}) == 1 and len({roots[i] for i in range(100, 130)}) == 1
    assert roots[0] != roots[100]


# Quality

def test_quality_agrees_with_labels(spark, data_root):
    docs, labels = read(spark, data_root, "sf0.1", "documents"), read(spark, data_root, "sf0.1", "labels")
    rows = quality.score_quality(docs).join(labels, "doc_id").select("quality", "quality_keep").collect()
    kept = [r["quality_keep"] for r in rows if r["quality"]]
    dropped = [not r["quality_keep"] for r in rows if not r["quality"]]
    assert np.mean(kept) > 0.98 and np.mean(dropped) > 0.9


def test_quality_of_odd_rows(spark):
    df = spark.createDataFrame([(1, None, 0.5), (2, "", 0.5), (2, " \n", 0.5)], "doc_id long, text string, quality_score double")
    rows = quality.score_quality(df).collect()
    assert [(r["quality_score"], r["quality_keep"]) for r in rows] == [(0.0, False)] * 3
    assert quality.score_quality(df.limit(0)).collect() == []


def test_copies_of_one_good_text_are_kept(spark):
    text = "The river was calm in the morning, and we walked along it for an hour. It was good to be out. Then it got late, and the road to town was dark."
    df = spark.range(60_000).selectExpr("id as doc_id", f"'{text}' as text", "1 as _text")
    assert quality.score_quality(df).where("not quality_keep").count() == 0


# Mixing

def test_each_source_stays_within_one_block():
    shares = {"a": 5, "b": 3, "c": 1, "d": 7}
    slots = mixing.frame_slots(shares)
    total = sum(shares.values())
    assert sorted(s for own in slots.values() for s in own) == list(range(total))
    for name, k in shares.items():
        for t in range(total + 1):
            assert abs(sum(s < t for s in slots[name]) - t * k / total) < 1


def test_mixture_holds_every_document_once(spark):
    rows = [(i, "big" if i % 3 else "small") for i in range(900)] + [(5, None), (5, None), (None, "small")]
    df = spark.createDataFrame(rows, "doc_id long, source string")
    got = mixing.mix_sources(df, {"big": 2, "small": 1}, block_docs=10, bucket_docs=50).collect()
    assert len({r["mix_position"] for r in got}) == len(rows)
    assert sorted(((r["doc_id"], r["source"]) for r in got), key=str) == sorted(rows, key=str)
    assert mixing.mix_sources(df.limit(0)).collect() == []
    assert mixing.mixed_order(df).columns == df.columns


# Language

def test_languages_of_held_out_documents(spark, data_root):
    docs = read(spark, data_root, "sf0.1", "documents")
    held_out = F.col("doc_id") % 3 == 1
    known = language.learn_languages(docs.where(~held_out))
    rows = language.identify_languages(docs.where(held_out), known).select("lang", "lang_pred").collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in rows]) > 0.99


def test_language_of_odd_rows(spark):
    learn = spark.createDataFrame([("the cat sat on the mat " * 5, "en"), ("der Hund und die Katze " * 5, "de"), ("x", None)],
                                  "text string, lang string")
    known = language.learn_languages(learn)
    df = spark.createDataFrame([(1, None), (2, ""), (3, "12 34"), (4, "The cat"), (5, "die Katze " * 20_000), (6, "ж")],
                               "doc_id long, text string")
    got = {r["doc_id"]: r["lang_pred"] for r in language.identify_languages(df, known).collect()}
    assert got == {1: "und", 2: "und", 3: "und", 4: "en", 5: "de", 6: "de"} | {6: known.languages[0]}
    assert language.learn_languages(learn.limit(0)) is None


# Pseudonyms: all personal data here is made up for the test.

def hidden(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    return [r[0] for r in pseudonyms.pseudonymize_documents(df, KEY).collect()]


def luhn(number):
    digits = [int(c) for c in reversed(re.sub(r"\D", "", number))]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def test_pseudonyms_keep_format_and_links(spark):
    values = ["4111 1111 1111 1111", "4012888888881881", "+1 (319) 555-5132", "10.0.0.255", "2024-02-29", "31.12.1999",
              "jo.81@mail4.example.com", "078-05-1120"]
    first = hidden(spark, [f"see {v}, and {v}." for v in values])
    for value, text in zip(values, first):
        a, b = re.fullmatch(r"see (.*), and (.*)\.", text).groups()
        assert a == b != value
        if "." not in value or "@" in value:
            assert re.sub(r"\d", "9", re.sub("[a-z]", "a", a)) == re.sub(r"\d", "9", re.sub("[a-z]", "a", value)) or "@" in value
    assert luhn(re.findall(r"see (.*), and", first[0])[0]) and luhn(re.findall(r"see (.*), and", first[1])[0])
    assert all(int(p) < 256 for p in re.findall(r"see (.*), and", first[3])[0].split("."))


def test_other_text_stays(spark):
    kept = ["", None, "no data here", "version 1.2.3.4.5", "id 4012888888881882", "999.1.1.1", "2024-13-45", "x" * 200_000 + " 12"]
    assert hidden(spark, kept) == kept


def test_numbers_are_permuted(spark):
    """Different values of a small format get different pseudonyms."""
    texts = [f"{a}.{b}.0.1" for a in range(20) for b in range(20)] + [f"2001-{m:02}-{d:02}" for m in range(1, 13) for d in range(1, 29)]
    assert len(set(hidden(spark, texts))) == len(texts)


def test_cards_beside_other_numbers(spark):
    cards = ["4111 1111 1111 1111", "4111111111111111", "3782 822463 10005", "5555-5555-5555-4444"]
    around = ["{} 12/27", "{} 123", "{} 1227 123", "123 {}", "2024 {}", "{} 078-05-1120", "{} 2024-02-29", "{} 10.0.0.1",
              "{} 4012888888881881", "4012 8888 8888 1881 {} 99"]
    texts = [form.format(card) for card in cards for form in around]
    for text, new in zip(texts, hidden(spark, texts)):
        for value in [*cards, "078-05-1120", "2024-02-29", "10.0.0.1", "4012888888881881", "4012 8888 8888 1881"]:
            assert value not in new, (text, new)
        assert re.sub(r"\d", "9", new) == re.sub(r"\d", "9", text) or "10.0.0.1" in text
    alone, followed = hidden(spark, ["4111 1111 1111 1111", "4111 1111 1111 1111 12/27"])
    assert followed == alone + " 12/27"


def test_dates_with_the_month_first(spark):
    dates = [f"{m:02}/{d:02}/{y}" for y in (1999, 2000) for m in range(1, 13) for d in range(1, 29)] + ["12/31/1999", "02/29/2000"]
    got = hidden(spark, dates)
    assert len(set(got)) == len(dates) and sum(a == b for a, b in zip(dates, got)) < 3
    for old, new in zip(dates, got):
        a, b, year = map(int, new.split("/"))
        assert 1900 <= year < 2100 and (a <= 12 < b if int(old[3:5]) > 12 else b <= 12 and a <= 31)


def test_international_phone_numbers(spark):
    phones = ["+14155550123", "+44 20 7946 0958", "+49 30 1234567", "+44 (0)20 7946 0958", "+33 1 99 00 12 34", "+358-9-1234567"]
    for old, new in zip(phones, hidden(spark, [f"call {p}, or {p}." for p in phones])):
        a, b = re.fullmatch(r"call (.*), or (.*)\.", new).groups()
        assert a == b != old and re.sub(r"\d", "9", a) == re.sub(r"\d", "9", old)
        assert a[:2] == old[:2]
    mixed = hidden(spark, ["+44 20 7946 0958 4111 1111 1111 1111", "+14155550123 2024-02-29"])
    assert "7946 0958" not in mixed[0] and "1111 1111" not in mixed[0] and "2024-02-29" not in mixed[1]


def test_words_after_a_colon_stay(spark):
    kept = ["The key: persistence", "turkey: delicious", "the secret: friendship", "monkey: \"chimpanzee\"", "donkey: area51base"]
    assert hidden(spark, kept) == kept


def test_credentials_are_hidden(spark):
    secrets = ["key: a1b2c3d4e5", "token = \"abcdefghij\"", "api_key=sk12345678", "apikey: 12ab34cd56", "secret='qwertyuiop'",
               "password: hunter2hunter2", "password=letmeinplease", "TOKEN = \"0badc0ffee0badc0\""]
    for old, new in zip(secrets, hidden(spark, secrets)):
        name, value = re.fullmatch(r"(\w+ ?[:=] ?[\"']?)(\w+)[\"']?", old).groups()
        assert new.startswith(name) and value not in new and len(new) == len(old), (old, new)


# Vector search

def test_search_equals_brute_force(spark):
    draw = np.random.default_rng(3)
    rows = [(i, [float(x) for x in draw.normal(size=6).round(1)]) for i in range(700)]
    odd = [(900, None), (901, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (10, rows[10][1])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = sorted(map(tuple, vector_search.nearest_vectors(df, F.col("vec_id") % 50 == 0, shard_rows=200, block_queries=5).collect()))
    points = np.floor(np.array([v for _, v in rows]) * 256).astype(int)
    want = []
    for q in range(0, 700, 50):
        scores = points @ points[q]
        order = [int(i) for i in np.lexsort((np.arange(700), -scores)) if i != q][:5]
        want += [(q, n + 1, i, int(scores[i])) for n, i in enumerate(order)]
    assert got == want
    assert vector_search.nearest_vectors(df.limit(0), F.lit(True)).collect() == []


def test_query_blocks_are_not_broadcast(spark, monkeypatch):
    plans = []

    class Watched(vector_search.Stored):
        def __call__(self, df):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return super().__call__(df)

    monkeypatch.setattr(vector_search, "Stored", Watched)
    df = spark.createDataFrame([(i, [float(i % 7), 1.0, -300.0]) for i in range(60)], "vec_id long, embedding array<double>")
    got = vector_search.nearest_vectors(df, F.col("vec_id") % 50 == 0, k=1, shard_rows=20, block_queries=1).collect()
    assert {(r["query_id"], r["vec_id"]) for r in got} == {(0, 1), (50, 6)}
    searches = [p for p in plans if "MapInArrow" in p]
    assert len(searches) == 2 and all("SortMergeJoin [shard" in p for p in searches)


# Fingerprints

def test_fingerprints_estimate_similarity(spark):
    draw = random.Random(5)
    words = [draw.choice("abcdefgh") + str(draw.randrange(500)) for _ in range(1_000)]
    mixed = words[:700] + [f"new{i}" for i in range(300)]
    rows = [(" ".join(words), " ".join(mixed)), ("a b", "a  b"), ("", None), ("a", ""), (" ".join(words), " ".join(words))]
    df = spark.createDataFrame(rows, "text string, other string")
    both = add_fingerprint(add_fingerprint(df, "text", "f"), "other", "g")
    near = [r[0] for r in both.select(likeness(F.col("f"), F.col("g"))).collect()]
    grams = lambda w: {tuple(w[i:i + 5]) for i in range(len(w) - 4)}
    true = len(grams(words) & grams(mixed)) / len(grams(words) | grams(mixed))
    assert abs(near[0] - true) < 0.12 and near[1:] == [1.0, 1.0, 0.0, 1.0]


# Archives

def test_archives_round_trip(spark):
    pages = [(1, "http://a.example/x", "same\r\n\r\nWARC/1.1"), (2, "https://www.a.example/x", "same\r\n\r\nWARC/1.1"),
             (3, None, None), (4, "http://b.example/", ""), (5, "http://a.example/a\nb", "é" * 70_000), (5, "http://c.example", "x")]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/warc"
    archives.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    got = archives.capture_history(spark, folder).collect()
    digest = lambda t: base64.b32encode(hashlib.sha1((t or "").encode()).digest()).decode()
    want = [(i, len((t or "").encode()), digest(t), *({1: ("revisit", 2), 3: ("revisit", 4)}.get(i, ("response", None)))) for i, _, t in pages]
    assert sorted((r.page_id, r.bytes, r.digest, r.record_type, r.refers_to) for r in got) == sorted(want)
    keys = [r.url_key or "" for r in got]
    assert keys == sorted(keys)


def test_loser_tree_merges_runs():
    draw = random.Random(2)
    for k in range(9):
        runs = [sorted((draw.randrange(50), i, j) for j in range(draw.randrange(8))) for i in range(k)]
        assert list(archives.merge_runs(runs)) == sorted(x for run in runs for x in run)


# Toxicity: the insults are the mild ones of the test tables.

def test_toxicity_of_held_out_and_disguised_texts(spark):
    draw = random.Random(4)
    stock = ["the", "house", "river", "under", "stone", "garden", "winter", "letter", "paper", "music"]
    bad = ["idiot", "stupid"]
    rows = []
    for i in range(600):
        words = draw.choices(stock, k=30)
        if i % 5 == 0:
            words[draw.randrange(30)] = draw.choice(bad)
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    new = [(1000, "the river 1d10t garden"), (1001, "the river i d i o t garden"), (1002, "stone stuuupid letter"),
           (1003, "the winter garden"), (1004, None), (1005, "")]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    docs = labelled.select("doc_id", "text").union(spark.createDataFrame(new, "doc_id long, text string"))
    got = {r["doc_id"]: r["predicted"] for r in toxicity.score_toxicity(docs, labelled.where("doc_id < 500")).collect()}
    assert [got[i] for i in range(1000, 1006)] == [1, 1, 1, 0, 0, 0]
    assert all(got[i] == label for i, _, label in rows)


def test_words_that_are_telling_only_when_frequent(spark):
    draw = random.Random(5)
    stock = ["the", "house", "river", "under", "stone", "garden", "winter", "letter", "paper", "music"]
    rows = []
    for i in range(600):
        words = draw.choices(stock, k=60)
        # "grumble" is made up as the sign: once in a clean text, three times in a toxic one.
        for at in draw.sample(range(60), 3 if i % 5 == 0 else 1):
            words[at] = "grumble"
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    got = toxicity.score_toxicity(labelled.select("doc_id", "text"), labelled.where("doc_id < 500")).collect()
    assert all(r["predicted"] == int(r["doc_id"] % 5 == 0) for r in got)


def test_copies_of_a_toxic_text_count_once(spark):
    """The toxic text and its thousand copies are made up for the test."""
    draw = random.Random(6)
    stock = ["the", "house", "river", "under", "stone", "garden", "winter", "letter", "paper", "music"]
    rows = [(i, " ".join(draw.choices(stock, k=30)) + (" idiot" if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(600)]
    rows += [(i, "you idiot with your yellow bicycle", 1) for i in range(1000, 2000)]
    new = [(3000, "the yellow bicycle"), (3001, "the river idiot")]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    docs = spark.createDataFrame(new, "doc_id long, text string")
    got = {r["doc_id"]: r["predicted"] for r in toxicity.score_toxicity(docs, labelled).collect()}
    assert got == {3000: 0, 3001: 1}
