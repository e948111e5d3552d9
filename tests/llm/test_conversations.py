"""Conversation repair against trying all edits, on made-up chats."""

import hashlib
import random
from functools import lru_cache

from keyedflow.llm.conversations import cheapest, conversation_hashes, repair, repair_conversations

NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}
SCHEMA = "conv_id long, turn long, role string, text string, key string, position int"


def expected(rows):
    """(blank, duplicate, truncated, cost, audit, lines) by trying every edit of every row."""
    faults, seen = [], set()
    for role, text in rows:
        core = text.strip(" \t\n\x0b\f\r")
        faults.append("b" if not core else "d" if (role, text) in seen else "t" if core[-1] not in ".!?" else "")
        seen.add((role, text))

    @lru_cache(None)
    def rest(at, last, inserts):
        ways = [(0, "", ())] if at == len(rows) and last in ("", "a") else []

        def add(cost, edit, line, then):
            if then:
                ways.append((cost + then[0], edit + then[1], line + then[2]))

        for role in NEXT[last].replace("s", ""):
            if inserts:
                add(3, "I", (NAMES[role] + ":",), rest(at, role, inserts - 1))
        if at < len(rows):
            add(4, "D", (), rest(at + 1, last, 2))
            role, text = rows[at]
            if faults[at] not in ("b", "d"):
                more = 3 * (faults[at] == "t")
                if role[:1] and role[0] in NEXT[last]:
                    add(more, "K", (f"{role}:{text}",), rest(at + 1, role[0], 2))
                for to in NEXT[last].replace("s", ""):
                    add(3 + more, "R", (f"{NAMES[to]}:{text}",), rest(at + 1, to, 2))
        return min(ways, default=None)

    return *(faults.count(f) for f in "bdt"), *rest(0, "", 2)


def test_repair_equals_trying_all_edits(spark):
    rng = random.Random(3)
    texts = ["Yes.", "No!", "Why?", "cut of", "", " \t", "é。", "Done.  \n", "Yes."]
    chats = {n: [(rng.choice(["system", "user", "assistant", "user", "assistant", "tool", ""]), rng.choice(texts) + rng.choice(["", str(k) + "."]))
                 for k in range(rng.randrange(1, 9))] for n in range(150)}
    rows = [(n, k, role, text, "mine", 1) for n, chat in chats.items() for k, (role, text) in enumerate(chat)]
    report, repaired = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    found = {r["conv_id"]: r for r in report.collect()}
    hashes = {r["conv_id"]: r["sha256"] for r in conversation_hashes(repaired).collect()}
    for n, chat in chats.items():
        *faults, cost, audit, lines = expected(chat)
        r = found[n]
        assert [r["blank"], r["duplicate"], r["truncated"], r["cost"], r["audit"]] == [*faults, cost, audit], chat
        assert hashes.get(n) == (hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None)


def test_parts_agree_with_the_whole():
    rng = random.Random(4)
    for _ in range(60):
        letters = "".join(rng.choice("BCBCBCAFJKNOD") for _ in range(30))
        cuts = sorted(rng.sample(range(1, 30), 3))
        parts = [letters[a:b] for a, b in zip([0, *cuts], [*cuts, 30])]
        assert repair(parts) == cheapest(letters, 0, (0, 3))


def test_long_chat_nulls_and_missing_turns(spark):
    rows = [(1, k, "assistant" if k % 2 else "user", f"Line {k}.", "x", 0) for k in range(1500)]
    rows += [(None, 5, "user", "Hi.", "x", 0), (None, 9, "assistant", "Hello.", "x", 0), (2, None, None, None, None, None), (3, 1, "user", "A.", "x", 0),
             (3, 1, "user", "A.", "x", 0), (3, 2, "assistant", "word " * 50_000 + ".", "x", 0)]
    report, repaired = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    found = {r["conv_id"]: tuple(r)[1:] for r in report.collect()}
    assert found == {1: (0, 0, 0, 0, 0, 0, "K" * 1500), None: (3, 0, 0, 0, 0, 0, "KK"), 2: (0, 1, 0, 0, 0, 4, "D"), 3: (0, 0, 1, 0, 1, 4, "KDK")}
    assert repaired.where("conv_id = 1").count() == 1500
    assert [r["role"] for r in repaired.where("conv_id is null").orderBy("position").collect()] == ["user", "assistant"]


def test_empty_table(spark):
    report, repaired = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert report.count() == 0 and conversation_hashes(repaired).count() == 0
