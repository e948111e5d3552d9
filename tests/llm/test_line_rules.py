"""Line rules against plain Python, on small made-up pages."""

import re
from collections import Counter

from keyedflow.llm.line_rules import MEASURES, apply_line_rules

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, source string, text string, kept string, row int, t string"


def measured(text):
    text = text or ""
    words = WORDS.findall(text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    seen, again = set(), 0
    for line in text.split("\n"):
        if WORDS.search(line):
            again += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(repeated)


def page(n, body=60):
    return "\n".join(["Home | About | Help", " ".join(f"w{n}x{k}" for k in range(body)), "All  rights reserved 2020"])


def test_measures_equal_plain_python(spark):
    texts = [None, "", " \n\t\n ", "é ü ß a", "a b c a b c a b c", "x\nx\nx \n\nx", "# * <b> $5\r\n# * <b> $5", "one two", "\nlast\n",
             "long word " * 20_000, "a" * 300_000, "end with feed\n", page(1), page(1)]
    docs = spark.createDataFrame([(n, "h", t, "mine", 1, "t") for n, t in enumerate(texts)], SCHEMA)
    rows = {r["doc_id"]: r for r in apply_line_rules(docs).collect()}
    assert len(rows) == len(texts)
    for n, text in enumerate(texts):
        assert tuple(rows[n][m] for m in MEASURES) == measured(text), n
        failed = rows[n]["n_words"] < 50 or 100 * rows[n]["n_repeat_words"] > 50 * rows[n]["n_words"]
        assert rows[n]["base_failed"] == failed and not (failed and rows[n]["kept"])
        assert rows[n]["row"] == 1 and rows[n]["t"] == "t"


def test_frequent_lines_go_and_depleted_documents_are_rejected(spark):
    pages = [(n, "a.example", page(n)) for n in range(20)]
    # Ten captures of one page count once; the other host shows the menu too rarely.
    pages += [(100 + n, "a.example", page(99)) for n in range(10)] + [(200 + n, "b.example", page(n)) for n in range(3)]
    notice = "\n".join(["HOME | About |\tHelp"] * 20 + ["all rights\treserved 2020"] * 10 + ["own words here"])
    pages += [(300, "a.example", notice), (301, None, notice)]
    docs = spark.createDataFrame([(i, h, t, "x", 0, "t") for i, h, t in pages], SCHEMA)
    rows = {r["doc_id"]: r for r in apply_line_rules(docs, clean_text=True).collect()}
    assert len(rows) == len(pages)
    assert rows[3]["text"] == page(3).split("\n")[1] and rows[3]["kept"] and rows[3]["removed_words"] == 9
    assert rows[105]["text"] == page(99).split("\n")[1] and rows[105]["kept"]
    assert rows[201]["text"] == page(1) and rows[201]["removed_words"] == 0
    assert rows[300]["text"] == "own words here" and not rows[300]["kept"]
    assert rows[301]["text"] == notice


def test_empty_table(spark):
    assert apply_line_rules(spark.createDataFrame([], SCHEMA)).count() == 0
