"""Repair of chat conversations at the least cost of edits.

A sound conversation is empty, or an optional system turn followed by pairs of a user turn and an
assistant turn. Rows with blank text and rows that repeat an earlier role and text must go; a text
that does not end in ``.``, ``!`` or ``?`` is truncated. The edits and what they cost:

======== === ============================================================
Keep      0  3 more if the row is truncated
Rerole    3  makes the row a user or assistant turn; 3 more if truncated
Delete    4
Insert    3  an empty user or assistant turn, anywhere
======== === ============================================================

The edits form a lattice: a node is the number of rows read and the place in the pattern. A
Dijkstra search runs from each end; when the two meet, all crossings of equal cost are finished, and
the cheapest repair with the least audit (the edits' initials, compared as ASCII) is taken.

Rows are ordered by turn (nulls first), then role and text. They are dealt out by ranges of that
order, so a long conversation is spread over many tasks; the search sees one letter a row, in
parts of at most 256 rows. Null roles and texts count as one space, and a null id is a
conversation of its own. An empty table gives empty results.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyedflow.llm.stored import Stored

WHITE = " \t\n\x0b\f\r"
PART_BITS = 8
# Places in the pattern: at the start, after the system turn, after a user turn, after an assistant turn.
NEXT = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}
SOUND = (0, 3)
# A row's letter: its fault (none, blank, duplicate, truncated) and its role's initial (s, u, a or another).
SOUND_ROW, BLANK, DUPLICATE, TRUNCATED = "ABCD", "EFGH", "IJKL", "MNOP"
INITIALS = str.maketrans("ABCDEFGHIJKLMNOP", "suao" * 4)


def moves(letter: str, place: int) -> list[tuple[int, str, int]]:
    """Edits (cost, initial, next place) of one row."""
    found = [(4, "D", place)]
    if letter not in BLANK + DUPLICATE:
        more = 3 if letter in TRUNCATED else 0
        found += [(more, "K", NEXT[place][r]) for r in letter.translate(INITIALS) if r in NEXT[place]]
        found += [(3 + more, "R", to) for role, to in NEXT[place].items() if role != "s"]
    return found


INSERTS = {place: [(3, "I", to) for role, to in NEXT[place].items() if role != "s"] for place in NEXT}
FORWARD = {letter: {place: moves(letter, place) for place in NEXT} for letter in SOUND_ROW + BLANK + DUPLICATE + TRUNCATED}


def _turned(edges: dict) -> dict:
    return {to: [(cost, name, place) for place in NEXT for cost, name, at in edges[place] if at == to] for to in NEXT}


BACKWARD, INSERTS_BACK = {letter: _turned(edges) for letter, edges in FORWARD.items()}, _turned(INSERTS)


@lru_cache(maxsize=50_000)
def cheapest(letters: str, start: int, goals: tuple[int, ...]) -> tuple[int, str] | None:
    """Least cost, and the least audit of that cost, from place ``start`` to one of ``goals``."""
    n = len(letters)
    # Entries are (cost, rows read from this side, audit, place). Only Keep can be free and it reads a
    # row, so a node's label is final when it leaves the heap.
    heaps = [[(0, 0, "", start)], [(0, 0, "", goal) for goal in goals]]
    labels = [{(0, start): (0, "")}, {(n, goal): (0, "") for goal in goals}]
    done: list[set] = [set(), set()]
    best = float("inf")
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
        side = int(heaps[1][0][0] < heaps[0][0][0])
        cost, read, audit, place = heapq.heappop(heaps[side])
        node = (n - read if side else read, place)
        if node in done[side]:
            continue
        done[side].add(node)
        other = labels[1 - side].get(node)
        if other:
            best = min(best, cost + other[0])
        steps = [(read, edge) for edge in (INSERTS_BACK if side else INSERTS)[place]]
        if read < n:
            edges = BACKWARD[letters[n - read - 1]] if side else FORWARD[letters[read]]
            steps += [(read + 1, edge) for edge in edges[place]]
        for now, (more, name, to) in steps:
            label = (cost + more, name + audit if side else audit + name)
            at = (n - now if side else now, to)
            if at not in labels[side] or label < labels[side][at]:
                labels[side][at] = label
                heapq.heappush(heaps[side], (label[0], now, label[1], to))
                if at in labels[1 - side]:
                    best = min(best, label[0] + labels[1 - side][at][0])
    crossings = [(cost + labels[1][at][0], audit + labels[1][at][1]) for at, (cost, audit) in labels[0].items() if at in labels[1]]
    return min(crossings, default=None)


def repair(parts: list[str]) -> tuple[int, str]:
    """Least cost and audit of a conversation, given as the letters of its rows in parts."""
    if len(parts) < 2:
        return cheapest("".join(parts), 0, SOUND)
    labels = {0: (0, "")}
    for part in parts:
        ways = [(to, cost + way[0], audit + way[1]) for place, (cost, audit) in labels.items()
                for to in NEXT if (way := cheapest(part, place, (to,)))]
        labels = {to: min(way[1:] for way in ways if way[0] == to) for to in {way[0] for way in ways}}
    return min(labels[to] for to in SOUND if to in labels)


def outcomes(parts: list[str], audit: str) -> list[list[str]]:
    """For each row what the audit makes of it: K, U, A (kept, made user or assistant), u, a (inserted beside it)."""
    place, at, out = 0, 0, [[""] * len(part) for part in parts]
    where = [(p, k) for p, part in enumerate(parts) for k in range(len(part))]
    for edit in audit:
        p, k = where[min(at, len(where) - 1)]
        if edit == "K":
            role = parts[p][k].translate(INITIALS)
        else:
            role = "a" if place == 2 else "u"
        if edit != "D":
            out[p][k] += {"K": "K", "R": role.upper(), "I": role}[edit]
            place = NEXT[place][role]
        at += edit != "I"
    return out


def _letter(fault: Column, role: Column) -> Column:
    initial = F.coalesce(F.nullif(F.instr(F.lit("sua"), F.substring(role, 1, 1)) * (role != "").cast("int"), F.lit(0)), F.lit(4))
    return F.substring(F.lit(SOUND_ROW + BLANK + DUPLICATE + TRUNCATED), fault * 4 + initial, F.lit(1))


def repair_conversations(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> tuple[DataFrame, DataFrame]:
    """A report per conversation, and the rows of the repaired conversations.

    Report: conv_id, gaps (missing turn numbers), blank, duplicate, truncated, illegal (neighbours that
    no sound conversation has), cost, audit. Rows: conv_id, position and nth (their order), role, text.
    """
    stored = Stored(rows.sparkSession, "conversations")
    space = F.lit(" ")
    key = F.coalesce(F.concat(F.lit("="), F.col(conversation).cast("string")), F.lit(""))
    ordered = stored(rows.select(key.alias("key"), F.col(conversation).alias("conv_id"), F.col(turn).cast("long").alias("turn"),
                                 F.coalesce(F.col(role).cast("string"), space).alias("role"),
                                 F.coalesce(F.col(text).cast("string"), space).alias("text"))
                     .repartitionByRange("key", "turn", "role", "text").sortWithinPartitions("key", "turn", "role", "text")
                     .withColumn("position", F.monotonically_increasing_id()))

    end = F.substring(F.rtrim("text", F.lit(WHITE)), -1, 1)
    seen = F.row_number().over(Window.partitionBy("key", "same").orderBy("position")) > 1
    part = F.shiftright("position", PART_BITS)
    marked = ordered.select("key", "conv_id", "position", part.alias("part"), "role", end.alias("end"), F.xxhash64("role", "text").alias("same"))
    fault = F.when(F.col("end") == "", 1).when(seen, 2).when(~F.col("end").isin(".", "!", "?"), 3).otherwise(0)
    letters = marked.select("key", "conv_id", "part", F.struct("position", _letter(fault, F.col("role")).alias("letter")).alias("l"))
    parts = letters.groupBy("key", "conv_id", "part").agg(F.array_sort(F.collect_list("l")).alias("l")).select(
        "key", "conv_id", F.struct("part", F.col("l")[0]["position"].alias("first"), F.array_join("l.letter", "").alias("letters")).alias("p"))
    turns = ordered.select("key", "turn").distinct().groupBy("key").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"))
    whole = parts.groupBy("key", "conv_id").agg(F.array_sort(F.collect_list("p")).alias("p")).select(
        "key", "conv_id", F.col("p.part").alias("parts"), F.col("p.first").alias("firsts"), F.col("p.letters").alias("letters"))

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for letters in batch.column("letters").to_pylist():
                cost, audit = repair(letters)
                joined = "".join(letters)
                roles = joined.translate(INITIALS)
                counts = [sum(joined.count(c) for c in fault) for fault in (BLANK, DUPLICATE, TRUNCATED)]
                illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
                out.append((*counts, illegal, cost, audit, outcomes(letters, audit)))
            kinds = [pa.int64()] * 5 + [pa.string(), pa.list_(pa.list_(pa.string()))]
            kept = batch.drop_columns(["letters"])
            yield pa.RecordBatch.from_arrays([*kept.columns, *[pa.array(c, kind) for c, kind in zip(zip(*out), kinds)]],
                                             names=[*kept.schema.names, *found])

    found = ["blank", "duplicate", "truncated", "illegal", "cost", "audit", "outcomes"]
    schema = whole.drop("letters").schema
    for name in found[:5]:
        schema = schema.add(name, "long")
    solved = stored(whole.mapInArrow(solve, schema.add("audit", "string").add("outcomes", T.ArrayType(T.ArrayType(T.StringType())))))
    report = solved.join(turns, "key").select("conv_id", "gaps", *found[:-1])

    plans = solved.select("key", F.explode(F.arrays_zip("parts", "firsts", "outcomes")).alias("p")).select(
        "key", F.col("p.parts").alias("part"), F.col("p.firsts").alias("first"), F.col("p.outcomes").alias("outcomes"))
    made = ordered.withColumn("part", part).join(plans, ["key", "part"]).select(
        "conv_id", "position", "role", "text", F.posexplode(F.split(F.get("outcomes", (F.col("position") - F.col("first")).cast("int")), "")).alias("nth", "what"))
    repaired = made.where("what <> ''").select(
        "conv_id", "position", "nth", F.when(F.lower("what") == "u", "user").when(F.lower("what") == "a", "assistant").otherwise(F.col("role")).alias("role"),
        F.when(F.col("what").isin("u", "a"), "").otherwise(F.col("text")).alias("text"))
    return report, repaired


def conversation_hashes(rows: DataFrame) -> DataFrame:
    """conv_id, sha256 of each conversation's lines ``role:text``, joined by line feeds in order.

    ``rows`` are repaired rows. A conversation passes through its task row by row and is never held whole.
    """
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state = None, None
        for batch in batches:
            ids, keys, lines = batch.column("conv_id"), batch.column("key").to_pylist(), batch.column("line").to_pylist()
            ended = []
            for at, (key, line) in enumerate(zip(keys, lines)):
                if state is not None and key == now[0]:
                    state.update(b"\n")
                else:
                    if state is not None:
                        ended.append((now[1], state.hexdigest()))
                    now, state = (key, ids.slice(at, 1)), hashlib.sha256()
                state.update(line.encode())
            if ended:
                yield result(ended)
        if state is not None:
            yield result([(now[1], state.hexdigest())])

    def result(ended: list) -> pa.RecordBatch:
        ids, digests = zip(*ended)
        return pa.RecordBatch.from_arrays([pa.concat_arrays(ids), pa.array(digests)], names=["conv_id", "sha256"])

    key = F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit(""))
    lines = rows.select("conv_id", key.alias("key"), "position", "nth", F.concat("role", F.lit(":"), "text").alias("line"))
    return (lines.repartition("key").sortWithinPartitions("key", "position", "nth")
            .mapInArrow(hashes, rows.select("conv_id").schema.add("sha256", "string")))
