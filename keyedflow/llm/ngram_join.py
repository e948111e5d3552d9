"""Exact Jaccard self-join of documents on word n-grams, returned as classes of linked documents.

Two documents link when the Jaccard similarity of their n-gram sets reaches a threshold.
The join skips most of the work by relations between sets:

* Equal sets are one set from the start, however many documents hold it.
* **Index lists of equal parts.** Linked sets hold at most a known number of n-grams apart. The range
  of n-gram hashes is cut into more parts than that, so in some part both hold the same n-grams. A set
  is entered in one list for each of its largest parts, by all that it holds there. Sets that only
  share frequent n-grams therefore hardly ever meet, however many documents there are.
* **Answers from a similar set.** In each list one set, the hub, is compared with the others.
  Its differences to them show which set is the most central one, and give the differences to
  that centre without comparing sets again. For sets y, z with differences Dy, Dz to the centre,
  |y ^ z| = |Dy| + |Dz| - 2 |Dy & Dz|. If y and z link but are not both linked to the centre,
  Dy and Dz share an n-gram; what only one set of the group has or lacks bounds the sizes of the
  sets it can link to. So few pairs are left around a centre, however large the group.
  Members too far from the hub for that go to the next round with a new hub.
  Most of those share nothing but a common passage, so their lists are made anew from the
  first positions of each set when its n-grams are ordered from rare to frequent.

Rows with a null id take no part. Repeated rows and rows that repeat an id count as
documents of their own with that id. Extra columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyedflow.llm.components import connected
from keyedflow.llm.stored import Stored
from keyedflow.llm.wordhash import list_column, mix, shingle_hashes, text_chunks, word_hashes

SPARE_PARTS = 4


# Below this similarity the parts would hold less than one n-gram.
LEAST_PERCENT_FOR_PARTS = 60


def most_apart(n: int, percent: int) -> int:
    """The most n-grams that a set of ``n`` and a set linked to it can hold apart from what they share."""
    return (n + 100 * n // percent) * (100 - percent) // (100 + percent)


@lru_cache(maxsize=256)
def _size_class(number: int, percent: int) -> tuple[int, np.ndarray]:
    """First size of a class of set sizes, and where the parts of the hash range begin for it.

    A class is so wide that linked sets are of the same class or of neighbouring ones.
    """
    start = 1
    for _ in range(number):
        start = max(2 * start, -(-100 * start // percent))
    parts = most_apart(max(2 * start, -(-100 * start // percent)) - 1, percent) + 1
    parts += parts // SPARE_PARTS
    return start, np.arange(parts, dtype=np.uint64) * np.uint64(((1 << 64) - 1) // parts)


def _part_keys(tokens: np.ndarray, mixed: np.ndarray, percent: int) -> np.ndarray:
    """Index list keys of a set, one of which it shares with each different set linked to it.

    Linked sets differ in ``apart`` parts at most. Of their equal parts the one with the most
    n-grams is therefore among the ``apart + 1`` largest parts of both.
    """
    n = len(tokens)
    if percent < LEAST_PERCENT_FOR_PARTS:
        return tokens[:n * (100 - percent) // 100 + 1]
    apart = most_apart(n, percent)
    if not apart:
        return tokens[:0]
    own = 0
    while _size_class(own + 1, percent)[0] <= n:
        own += 1
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed)))
    keys = []
    for number in range(own, own + 1 + (_size_class(own + 1, percent)[0] <= 100 * n // percent)):
        begins = _size_class(number, percent)[1]
        edges = np.append(np.searchsorted(tokens, begins), n)
        largest = np.argsort(np.diff(edges), kind="stable")[-apart - 1:]
        label = np.uint64(number << 32) + largest.astype(np.uint64)
        keys.append(mix(sums[edges[largest + 1]] - sums[edges[largest]] + mix(label)))
    return np.concatenate(keys)


def _describe(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    """(id, n, s, keys): set size, set id and index list keys of each document."""
    for batch in batches:
        for start, end, data, offsets in text_chunks(batch.column(1)):
            hashes, first = shingle_hashes(*word_hashes(data, offsets), words)
            sizes, ids, keys = [], [], []
            for a, b in zip(first[:-1], first[1:]):
                tokens = np.unique(hashes[a:b])
                mixed = mix(tokens)
                sizes.append(len(tokens))
                ids.append(mix(np.sum(mixed, dtype=np.uint64, keepdims=True) + np.uint64(len(tokens)))[0])
                keys.append(_part_keys(tokens, mixed, percent))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(start, end - start).cast(pa.int64()),
                pa.array(sizes, pa.int64()),
                pa.array(np.array(ids, np.uint64).view(np.int64)),
                list_column(np.concatenate(keys).view(np.int64), np.array([len(k) for k in keys]), pa.int64()),
            ], names=["id", "n", "s", "keys"])


def _token_sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """(s, tokens): set id and sorted n-gram hashes of each text."""
    for batch in batches:
        for _, _, data, offsets in text_chunks(batch.column(0)):
            hashes, first = shingle_hashes(*word_hashes(data, offsets), words)
            sets = [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:])]
            ids = [mix(np.sum(mix(t), dtype=np.uint64, keepdims=True) + np.uint64(len(t)))[0] for t in sets]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.array(ids, np.uint64).view(np.int64)),
                list_column(np.concatenate(sets).view(np.int64), np.array([len(t) for t in sets]), pa.int64()),
            ], names=["s", "tokens"])


def _shared_lists(lists: DataFrame) -> DataFrame:
    """The index lists (g, s, far) that can still hold a link: of two sets or more, one of them still open."""
    held = (lists.groupBy("g").agg(F.min("s").alias("lo"), F.max("s").alias("hi"), F.max("far").alias("open"))
            .where("lo <> hi and open").select("g"))
    return lists.join(held, "g")


def _settled_groups(lists: DataFrame, near: DataFrame) -> DataFrame:
    """The index lists (g, s, far) without the pairs of sets that are near the same hub.

    All links among the sets near one hub are known. Each set counts to the largest such group
    it is in. In each list the largest group is then closed, if that leaves fewer sets open.
    """
    sizes = near.groupBy("hub").agg(F.count(F.lit(1)).alias("others"))
    groups = (near.select("s", "hub").union(sizes.select("hub", "hub")).join(sizes, "hub")
              .groupBy("s").agg(F.max(F.struct("others", "hub"))["hub"].alias("group")))
    lists = lists.join(groups, "s", "left").withColumn("group", F.coalesce("group", "s"))
    most = (lists.groupBy("g", "group").agg(F.count(F.lit(1)).alias("sets"), F.sum(F.col("far").cast("long")).alias("far"))
            .groupBy("g").agg(F.max(F.struct("sets", "group"))["group"].alias("most"),
                              (F.sum("sets") - F.max("sets") < F.sum("far")).alias("fewer")))
    return (lists.join(most, "g")
            .select("g", "s", F.when(F.col("fewer"), F.col("group") != F.col("most")).otherwise(F.col("far")).alias("far")))


def _rarest(tokens: DataFrame, first: Column) -> DataFrame:
    """The ``first`` rarest tokens of each set, without those that no other set holds.

    When two sets both miss at most d of each other's tokens, the d + 1 rarest tokens of each
    have one in common.
    """
    held = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    ordered = F.array_sort(F.collect_list(F.struct("sets", "token")))
    left = F.greatest(first - F.col("n") + F.size("ordered"), F.lit(0))
    return (tokens.join(held, "token").groupBy("s", "n").agg(ordered.alias("ordered"))
            .select("s", "n", F.explode(F.slice("ordered", F.lit(1), left.cast("int"))).alias("t"))
            .select("s", "n", "t.token"))


def _size_blocks(lists: DataFrame, percent: int) -> DataFrame:
    """Cut the lists (token, s, n) by set size into blocks (g, s, far).

    Sets enter the block of their own size step and the next, so linked sets still meet.
    """
    step = F.floor(F.log("n") / math.log(100 / min(percent, 99)) * (1 - 1e-6))
    return (lists.select("token", "s", F.explode(F.array(step, step + 1)).alias("step"))
            .select(F.xxhash64("token", "step").alias("g"), "s", F.lit(True).alias("far")))


def _first_lists(known: DataFrame) -> DataFrame:
    """The lists (g, s, far) of equal parts, where more than one set is in a list.

    Each entry is shuffled once: the rows of a list are kept or dropped where they were brought together.
    """
    same = Window.partitionBy("g")
    return (known.select(F.explode("keys").alias("g"), "s")
            .select("g", "s", F.min("s").over(same).alias("lo"), F.max("s").over(same).alias("hi"))
            .where("lo <> hi").select("g", "s", F.lit(True).alias("far")).distinct())


def _rare_lists(sets: DataFrame, percent: int) -> DataFrame:
    """Blocks of the lists of the rarest n-grams of the sets."""
    tokens = sets.select("s", F.size("tokens").alias("n"), F.explode("tokens").alias("token"))
    return _size_blocks(_rarest(tokens, F.col("n") - F.ceil(F.col("n") * percent / 100) + 1), percent)


def _verify(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Compare the sets of each pair (s, hub): whether they link, and what s has more and less than the hub."""
    hub_sets = sets.select(F.col("s").alias("hub"), F.col("tokens").alias("hub_tokens"))
    both, n, m = F.col("both"), F.col("n"), F.col("m")
    c = (100 - percent) / (100 + percent)
    t = percent / 100
    return (
        pairs.select("s", "hub").distinct().join(sets, "s").join(hub_sets, "hub")
        .select("s", "hub", F.size("tokens").alias("n"), F.size("hub_tokens").alias("m"),
                F.size(F.array_intersect("tokens", "hub_tokens")).alias("both"), "tokens", "hub_tokens")
        .withColumn("linked", 100 * both >= percent * (n + m - both))
        # Beyond this distance a set cannot link to any set that is linked to the hub.
        .withColumn("near", (n + m - 2 * both) <= F.ceil(c * n * (1 + 2 / t + 1 / t ** 2)))
        .select("s", "hub", "n", "m", "linked", "near",
                F.when(F.col("near"), F.array_except("tokens", "hub_tokens")).alias("more"),
                F.when(F.col("near"), F.array_except("hub_tokens", "tokens")).alias("less")))


def _alike(apart: Column, n: str, m: str, percent: int) -> Column:
    """Whether sets of ``n`` and ``m`` n-grams link when ``apart`` n-grams are in one of them only."""
    return apart * (100 + percent) <= (F.col(n) + F.col(m)) * (100 - percent)


def _around_centres(near: DataFrame, percent: int, stored: Stored) -> DataFrame:
    """Describe the sets near each hub by their differences to the most central of them.

    What more than half of them have, or lack, unlike the hub is known from one count; the set
    with the fewest differences to that majority is the centre. Most sets of a group of edited
    copies link to it.
    """
    hubs = near.groupBy("hub").agg(F.count(F.lit(1)).alias("others"), F.first("m").alias("n"))
    none = F.array().cast("array<long>")
    usual = (near.select("hub", F.explode(F.concat("more", "less")).alias("token"))
             .groupBy("hub", "token").agg(F.count(F.lit(1)).alias("sets"))
             .join(hubs, "hub").where("2 * sets > others + 1")
             .groupBy("hub").agg(F.collect_list("token").alias("usual")))
    group = near.select("hub", "s", "n", "linked", "more", "less").unionByName(
        hubs.select("hub", F.col("hub").alias("s"), "n", F.lit(True).alias("linked"), none.alias("more"), none.alias("less")))
    diff = F.concat("more", "less")
    distance = F.size(diff) - 2 * F.size(F.array_intersect(diff, "usual"))
    centres = (group.join(usual, "hub", "left").withColumn("usual", F.coalesce("usual", none))
               .groupBy("hub").agg(F.min(F.struct(distance.alias("distance"), "s", F.col("n").alias("m"), "more", "less", "linked")).alias("c"))
               .select("hub", F.col("c.s").alias("centre"), "c.m", F.col("c.more").alias("more_c"),
                       F.col("c.less").alias("less_c"), F.col("c.linked").alias("hub_linked")))
    return stored(
        group.join(centres, "hub")
        .select("hub", "s", "n", "m", "centre", F.col("linked").alias("by_hub"), "hub_linked",
                F.concat(F.array_except("more", "more_c"), F.array_except("less_c", "less")).alias("more"),
                F.concat(F.array_except("less", "less_c"), F.array_except("more_c", "more")).alias("less"))
        .withColumn("linked", _alike(F.size("more") + F.size("less"), "n", "m", percent))
        # Linked to the hub is as good where the hub is linked to the centre: the class is the same.
        .withColumn("settled", F.col("linked") | (F.col("by_hub") & F.col("hub_linked"))))


def _pairs_left(bounded: DataFrame, percent: int, stored: Stored) -> DataFrame:
    """Pairs (hub, s, s2) of the sets of a group that can link by what both have unlike the centre.

    The differences to the centre are put in one order, from rare to frequent. A pair is taken
    only where the differences from the shared one on leave room for as many as a link needs, so
    sets that merely share frequent edits are not paired.
    """
    def step(size: Column) -> Column:
        return F.floor(F.log(size) * 100)

    held = bounded.select("hub", "s", F.explode("diff").alias("token"))
    counts = held.groupBy("hub", "token").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    ordered = (held.join(counts, ["hub", "token"]).groupBy("hub", "s")
               .agg(F.array_sort(F.collect_list(F.struct("sets", "token"))).alias("ordered")))
    most = F.floor(F.col("n") * (100 - percent) / (100 + percent) * (1 + 100 / percent)) + 1
    first = F.greatest(most - F.size("diff") + F.size("ordered"), F.lit(0)).cast("int")
    entries = stored(bounded.join(ordered, ["hub", "s"])
                     .select("hub", "s", "n", "settled", "low", "high", step(F.col("n")).alias("step"), F.size("diff").alias("apart"),
                             F.size("ordered").alias("held"), F.slice("ordered.token", F.lit(1), first).alias("tokens")))
    # ``left`` of the differences that other sets hold as well are at a token's place or after it.
    at = F.posexplode("tokens").alias("place", "token")
    left = (F.col("held") - F.col("place")).alias("left")
    asked = (entries.where("not settled").withColumn("step", F.explode(F.sequence(step(F.col("low")), step(F.col("high")))))
             .join(entries.select("hub", "step").distinct(), ["hub", "step"])
             .select("hub", "step", "s", "n", "low", "high", "apart", "held", at).withColumn("left", left).drop("held", "place"))
    others = (entries.select("hub", "step", "s", "n", "low", "high", "apart", "held", at).withColumn("left", left)
              .select("hub", "step", "token", *[F.col(x).alias(f"{x}2") for x in ("s", "n", "low", "high", "apart", "left")]))
    # The first difference that two linked sets share, in this order, leaves room for all others they share.
    fewest = F.col("apart") + F.col("apart2") - 2 * F.least("left", "left2")
    return (asked.join(others, ["hub", "step", "token"])
             .where("s <> s2 and n2 between low and high and n between low2 and high2")
             .where(_alike(fewest, "n", "n2", percent))
             .select("hub", "s", "s2").distinct())


def _links_apart_from_centres(group: DataFrame, percent: int, stored: Stored) -> DataFrame:
    """Links (a, b) of the sets that do not belong to their centre's class.

    What only one set of the group has, or only one lacks, differs in each of its pairs. This
    bounds the sizes of the sets it can link to, and most sets have none left.
    """
    group = group.join(group.where("not settled").select("hub").distinct(), "hub")
    tokens = group.select("hub", "s", F.explode(F.concat(
        F.transform("more", lambda x: F.struct(x.alias("token"), F.lit(1).alias("more"))),
        F.transform("less", lambda x: F.struct(x.alias("token"), F.lit(0).alias("more"))))).alias("t"))
    alone = (tokens.groupBy("hub", "t.token").agg(F.count(F.lit(1)).alias("sets"), F.min("s").alias("s"), F.min("t.more").alias("more"))
             .where("sets = 1").groupBy("hub", "s").agg(F.sum("more").alias("own"), F.sum(1 - F.col("more")).alias("lack")))
    bounded = (group.join(alone, ["hub", "s"], "left").fillna(0, ["own", "lack"])
               .withColumn("low", F.ceil((percent * F.col("n") + (100 + percent) * F.col("lack")) / 100))
               .withColumn("high", F.floor((100 * F.col("n") - (100 + percent) * F.col("own")) / percent))
               .where("low <= high")
               .select("hub", "s", "n", "settled", "low", "high", F.concat("more", "less").alias("diff")))
    bounded = stored(bounded)
    bounded = bounded.join(bounded.where("not settled").select("hub").distinct(), "hub")
    pairs = _pairs_left(bounded, percent, stored)
    y = bounded.select("hub", "s", "n", "diff")
    z = y.select("hub", *[F.col(x).alias(f"{x}2") for x in ("s", "n", "diff")])
    apart = F.size("diff") + F.size("diff2") - 2 * F.size(F.array_intersect("diff", "diff2"))
    return (pairs.join(y, ["hub", "s"]).join(z, ["hub", "s2"]).where(_alike(apart, "n", "n2", percent))
            .select(F.col("s").alias("a"), F.col("s2").alias("b")))


def _compare(lists: DataFrame, sets: DataFrame, percent: int, stored: Stored) -> tuple[DataFrame, DataFrame, DataFrame]:
    """One round over the lists: the links found, the lists left, and which sets (s) are near which hub."""
    # The set that shares most lists with others is the most central one: edits break blocks.
    degree = lists.groupBy("s").agg(F.count(F.lit(1)).alias("lists"))
    rank = F.col("far").cast("long") * F.lit(1 << 62) + F.least("lists", F.lit(1 << 20)) * F.lit(1 << 40) \
        + F.shiftrightunsigned("s", 24)
    hubs = lists.join(degree, "s").groupBy("g").agg(F.max_by("s", rank).alias("hub"))
    members = stored(lists.join(hubs, "g").where("s <> hub"))
    compared = stored(_verify(members, sets, percent))
    links = compared.where("linked").select(F.col("s").alias("a"), F.col("hub").alias("b"))

    # Near sets around a hub that are not all linked to it may link to one another.
    unsettled = (compared.where("near").groupBy("hub").agg(F.count(F.lit(1)).alias("others"), F.min("linked").alias("linked"))
                 .where("others > 1 and not linked").select("hub"))
    group = _around_centres(compared.where("near").join(unsettled, "hub"), percent, stored)
    links = (links.union(group.where("linked and s <> centre").select("s", "centre"))
             .union(_links_apart_from_centres(group, percent, stored)))

    rest = members.drop("far").join(compared.where("not linked").select("s", "hub", (~F.col("near")).alias("far")),
                                    ["s", "hub"]).select("g", "s", "far")
    return stored(links.distinct()), rest, compared.where("near").select("s", "hub")


def linked_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     words: int = 3, percent: int = 90, max_rounds: int = 5) -> DataFrame:
    """Rows (id, n_shingles, component_id), one per document.

    ``component_id`` is the smallest id among the documents reachable by links, the
    document's own included. Documents link when ``100 |x & y| >= percent |x | y|`` for their
    sets of ``words``-word n-grams; a text of fewer words is one n-gram, and an empty or null
    text links with nothing. Sets are told apart by 64-bit hashes.

    After ``max_rounds`` rounds the sets that are still open are compared with the others of
    their lists, so the result never depends on the limit.
    """
    spark = docs.sparkSession
    stored = Stored(spark, "ngram-join")
    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    described = stored(source.mapInArrow(lambda b: _describe(b, words, percent),
                                         "id long, n long, s long, keys array<long>"))
    known = described.where("id is not null and n > 0")
    lists = stored(_first_lists(known))

    # Texts are needed again only for sets that share a list: one document for each.
    holders = known.join(lists.select("s").distinct(), "s", "left_semi").groupBy("s").agg(F.min("id").alias("id"))
    texts = source.join(holders.select("id").distinct(), "id", "left_semi").select("text")
    sets = stored(texts.mapInArrow(lambda b: _token_sets(b, words), "s long, tokens array<long>")
                  .dropDuplicates(["s"]))

    links = near = None
    for done in range(max_rounds):
        if lists.isEmpty():
            break
        found, rest, around = _compare(lists, sets, percent, stored)
        links = found if links is None else links.union(found)
        near = around if near is None else near.union(around)
        lists = stored(_shared_lists(_settled_groups(rest, near)))
        if done == 0 and not lists.isEmpty():
            # Few sets are left, and only these are read in the next rounds.
            sets = stored(sets.join(lists.select("s").distinct(), "s", "left_semi"))
            lists = stored(_shared_lists(_settled_groups(_rare_lists(sets, percent), near)))
    else:
        if not lists.isEmpty():
            pairs = (lists.alias("x").join(lists.alias("y"), "g").where("x.s <> y.s and x.far and (x.s < y.s or not y.far)")
                     .select("x.s", F.col("y.s").alias("hub")))
            rest = stored(_verify(pairs, sets, percent).where("linked").select(F.col("s").alias("a"), F.col("hub").alias("b")))
            links = links.union(rest)

    smallest = known.groupBy("s").agg(F.min("id").alias("least"))
    if links is not None:
        roots = stored(connected(links, stored))
        classes = (smallest.join(roots.withColumnRenamed("node", "s"), "s", "left")
                   .select("s", "least", F.coalesce("root", "s").alias("root")))
        least = classes.groupBy("root").agg(F.min("least").alias("least"))
        smallest = classes.select("s", "root").join(least, "root").select("s", "least")
    return (described.where("id is not null and n > 0").join(smallest, "s")
            .select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.col("least").alias("component_id"))
            .union(described.where("id is null or n = 0").select("id", "n", "id")))


def documents_linked_by_ngrams(spark, tables_dir: str) -> DataFrame:
    """Classes of documents whose three-word n-grams have a Jaccard similarity of 0.9 or more."""
    return linked_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
