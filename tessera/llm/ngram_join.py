"""Documents whose word shingles overlap: an exact Jaccard self-join and its groups.

Most sets hold too many shingles found nowhere else to be similar to any other; a sample of
all shingles, chosen by hash, rules them out. Every other distinct set is indexed under its
prefix: so many of its rarest shingles that any set similar enough must share one of them.
Three relations between sets spare work that a plain index join repeats:

- *Answers from a similar set.* In each index list all sets are first compared with one of
  them, its leader, which has the most common shingles. Sets that prove similar to it form a
  group, whose links among each other say nothing new and are never looked for. What is
  left is compared with more members of the group, so that few sets remain that belong to a
  large group without being near its middle. A set's similarity to the leader also bounds
  its similarity to the leader's other partners (Jaccard distance is a metric).
- *Blocks by position.* What is left of a list is cut into blocks by how many shingles of
  a set follow the shared one. Two sets can only be similar if these numbers are within
  the threshold of each other, so a set visits its own and the two neighbouring blocks.
- *Prefixes by partner.* Two large sets need more shingles in common than a large and a small
  one, so fewer of their rarest shingles must include a shared one. A set stays only in those
  lists that it needs for the smallest other set there.
- *Equal sets* are one entry.

Shingles and sets are told apart by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.components import components
from tessera.llm.staging import staged
from tessera.llm.words import mix, text_bytes, words

#: Share of all shingles, chosen by hash, by which most sets are ruled out at first. It only
#: decides how much work is left for later steps, never which links are found.
SAMPLED = 0.35
#: So many members of a list's largest group meet the sets outside it, before all of them do.
LEADERS = 24


def _sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of every text; one for all words of a shorter text."""
    for w in words(texts, fold=True):
        shingles, before = w.windows(size)
        for k, (_, a, b) in enumerate(w.texts()):
            if 0 < b - a < size:
                yield w.run(a, b)
            else:
                yield np.unique(shingles[before[k]:before[k + 1]])


def _set_id(items: np.ndarray) -> int:
    return int(mix(mix(items).sum(keepdims=True) + np.uint64(len(items))).view(np.int64)[0])


def _in_sample(items: np.ndarray) -> np.ndarray:
    return items[:np.searchsorted(items, np.uint64(int(SAMPLED * 2**64)))]


def _described(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Id, number of shingles, how many of them are in the sample, and set id of each document."""
    for batch in batches:
        about = [(len(s), len(_in_sample(s)), _set_id(s)) for s in _sets(batch.column("text"), size)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), *(pa.array([row[k] for row in about], pa.int64()) for k in range(3))],
            ["id", "size", "sampled", "set"])


def _entries(sets: list[np.ndarray], ids: list[int]) -> pa.RecordBatch:
    """One row for each shingle of each set."""
    items = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    owners = np.repeat(np.array(ids, np.int64), [len(s) for s in sets])
    return pa.RecordBatch.from_arrays([pa.array(items.view(np.int64)), pa.array(owners)], ["item", "set"])


def _sampled_entries(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The sampled shingles of every set, once for equal sets of one batch."""
    for batch in batches:
        sets = {_set_id(s): _in_sample(s) for s in _sets(batch.column("text"), size)}
        yield _entries(list(sets.values()), list(sets))


def _all_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield _entries([np.frombuffer(x.as_buffer(), np.uint64) for x in batch.column("items")], batch.column("set").to_pylist())


def _whole_sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = list(_sets(batch.column("text"), size))
        yield pa.RecordBatch.from_arrays(
            [pa.array([_set_id(s) for s in sets], pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
             pa.array([s.tobytes() for s in sets], pa.binary())], ["set", "size", "items"])


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many shingles the two sets of each pair share."""
    for batch in batches:
        both = zip(batch.column("items_a"), batch.column("items_b"))
        n = [len(np.intersect1d(np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64),
                                assume_unique=True)) for a, b in both]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("a", "b", "total")), pa.array(n, pa.int64())],
                                         ["a", "b", "total", "shared"])


def _candidates(docs: DataFrame, about: DataFrame, size: int, percent: int) -> DataFrame:
    """``(set, size, items)`` of the sets that may be similar to another one.

    A set may lack at most ``100 - percent`` percent of its shingles in a similar set. One
    with more sampled shingles than that found nowhere else is similar to none.
    """
    everywhere = Window.partitionBy("item")
    entries = docs.select("text").mapInArrow(lambda x: _sampled_entries(x, size), "item bigint, `set` bigint")
    found = (entries.select("set", F.min("set").over(everywhere).alias("first"), F.max("set").over(everywhere).alias("last"))
             .where("first != last").groupBy("set").agg(F.count("*").alias("found")))
    # Copies of a set in several batches are counted several times here, so their sets may
    # stay without need.
    holders = (about.where("size > 0").groupBy("set", "size", "sampled").agg(F.min("id").alias("id")).join(found, "set", "left")
               .where(F.col("sampled") - F.coalesce("found", F.lit(0)) <= F.col("size") - _least_overlap("size", percent)))
    # Written first, so that the join with the texts is planned by its actual size.
    holders = staged(holders.select("id").distinct(), "set-holders")
    sets = docs.join(holders, docs.id.eqNullSafe(holders.id), "left_semi").select("text").mapInArrow(
        lambda x: _whole_sets(x, size), "`set` bigint, size bigint, items binary")
    return staged(sets.where("size > 0").dropDuplicates(["set"]), "candidate-sets")


def _least_overlap(size: str, percent: int) -> Column:
    """How many shingles of a set any similar set must hold."""
    return F.ceil(percent * F.col(size) / 100)


def _needed(sizes: Column, percent: int) -> Column:
    """How many shingles two sets must share that hold so many together."""
    return F.ceil(percent * sizes / (100 + percent))


def _index_lists(sets: DataFrame, percent: int) -> DataFrame:
    """``(item, set, size, weight, left, lead, lead_left)``: the prefix of each set, without
    shingles of its own.

    Shingles are ordered from rare to common; ``left`` of a set's shingles stand at or behind
    this one. All sets together hold a set's shingles ``weight`` times. ``lead`` is the set with
    the largest weight in the list of the shingle.
    """
    item = Window.partitionBy("item")
    entries = sets.select("set", "items").mapInArrow(_all_entries, "item bigint, `set` bigint")
    placed = (entries.withColumn("n", F.count("*").over(item)).where("n > 1")
              .withColumn("left", F.row_number().over(Window.partitionBy("set").orderBy(F.desc("n"), F.desc("item"))))
              .withColumn("weight", F.sum("n").over(Window.partitionBy("set"))))
    prefixes = placed.join(sets.select("set", "size"), "set").where(F.col("left") >= _least_overlap("size", percent))
    smallest = F.greatest(F.min("size").over(item), _least_overlap("size", percent))
    lists = (prefixes.withColumn("needed", _needed(F.col("size") + smallest, percent)).where("left >= needed")
             .withColumn("among", F.count("*").over(item)).where("among > 1")
             .withColumn("top", F.max(F.struct("weight", "set", "left")).over(item)))
    return lists.select("item", "set", F.col("size").cast("int").alias("size"), "weight", "left", F.col("top.set").alias("lead"),
                        F.col("top.left").alias("lead_left"))


def _compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``(a, b, jaccard, linked)`` of the pairs whose sizes allow a link."""
    side = lambda s: sets.select(F.col("set").alias(s), F.col("size").alias(f"size_{s}"), F.col("items").alias(f"items_{s}"))
    both = staged(pairs, "set-pairs").join(side("a"), "a").join(side("b"), "b").where(
        100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b"))
    counted = both.select("a", "b", (F.col("size_a") + F.col("size_b")).alias("total"), "items_a", "items_b").mapInArrow(
        _shared, "a bigint, b bigint, total bigint, shared bigint")
    union = F.col("total") - F.col("shared")
    return counted.select("a", "b", (F.col("shared") / union).alias("jaccard"),
                          (100 * F.col("shared") >= percent * union).alias("linked"))


def _leader_pairs(lists: DataFrame, percent: int) -> DataFrame:
    """Each list's leader with the sets that may be similar to it.

    What a set shares with the leader in its lists, with all that is left behind the last of
    these shingles, must reach the overlap that a link needs. Pairs that meet in lists of
    other leaders too are left to the later steps.
    """
    sizes = lists.select(F.col("set").alias("lead"), F.col("size").alias("lead_size")).distinct()
    counted = (lists.where("lead != set").groupBy("lead", "set", "size")
               .agg(F.count("*").alias("shared"), F.min(F.least("left", "lead_left")).alias("left")).join(sizes, "lead"))
    return counted.where((F.col("shared") - 1 + F.col("left") >= _needed(F.col("size") + F.col("lead_size"), percent))
                         & (100 * F.least("size", "lead_size") >= percent * F.greatest("size", "lead_size"))
                         ).select(F.col("lead").alias("a"), F.col("set").alias("b"))


def _in_groups(lists: DataFrame, groups: DataFrame) -> DataFrame:
    """``lists`` that hold more than one group, with each set's ``group`` and the largest, ``main``."""
    lists = (lists.join(groups.withColumnRenamed("node", "set"), "set", "left")
             .withColumn("group", F.coalesce("component", "set")).drop("component"))
    mixed = (lists.groupBy("item", "group").count().groupBy("item")
             .agg(F.max_by("group", "count").alias("main"), F.count("*").alias("groups"))
             .where("groups > 1").select("item", "main"))
    return lists.join(mixed, "item")


def _unknown(pairs: DataFrame, known: DataFrame) -> DataFrame:
    """The distinct pairs that have not been compared yet."""
    ordered = lambda df, *more: df.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), *more)
    return ordered(pairs).distinct().join(ordered(known), ["a", "b"], "left_anti")


def _more_leader_pairs(lists: DataFrame, groups: DataFrame) -> DataFrame:
    """The sets outside each list's largest group with some members that have common shingles."""
    lists = _in_groups(lists, groups)
    leaders = lists.where("group = main").groupBy("item", F.pmod(F.xxhash64("set"), F.lit(LEADERS))).agg(
        F.max(F.struct("weight", "set"))["set"].alias("b"))
    return lists.where("group != main").select("item", F.col("set").alias("a")).join(leaders, "item").select("a", "b")


def _remaining_pairs(lists: DataFrame, known: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets that no leader has joined or ruled out, and that may still be similar.

    A shared shingle leaves room for so many others before and behind it in both sets; too
    few in one place rule a pair out for good. What the prefixes share in all, with what is
    left behind the last of it, must reach the overlap that a link needs.
    """
    near = known.select(F.col("a").alias("lead"), F.col("b").alias("set"), "jaccard")
    lists = (_in_groups(lists, groups).join(near, ["lead", "set"], "left")
             .withColumn("far", F.when(F.col("lead") == F.col("set"), 0.0).otherwise(1 - F.col("jaccard"))))

    least = percent / 100
    apart = (1 - least) / (1 + least)
    reach = apart / least
    block = F.floor(F.log("left") / math.log((1 + reach) / (1 - reach))).cast("int") if reach < 1 else F.lit(0)
    blocks = F.array(block - 1, block, block + 1) if reach < 1 else F.array(block)
    cols = ["item", "set", "size", "left", "group", "far"]
    outside = lists.where("group != main").select(*cols, F.explode(blocks).alias("block"))
    every = lists.select("item", block.alias("block"), (F.col("group") == F.col("main")).alias("is_main"),
                         *(F.col(c).alias(f"{c}_b") for c in cols[1:]))
    sizes = F.col("size") + F.col("size_b")
    behind = F.col("left") - F.col("left_b")
    before = F.col("size") - F.col("size_b") - behind
    pairs = outside.join(every, ["item", "block"]).where(
        (F.col("group") != F.col("group_b")) & (F.col("is_main") | (F.col("set") < F.col("set_b")))
        & (F.abs(behind) + F.abs(before) <= apart * sizes + 1e-6)
        & (F.least("left", "left_b") >= _needed(sizes, percent))
        & F.coalesce(F.abs(F.col("far") - F.col("far_b")) <= 1 - least + 1e-9, F.lit(True)))
    pairs = (pairs.groupBy(F.least("set", "set_b").alias("a"), F.greatest("set", "set_b").alias("b"), sizes.alias("sizes"))
             .agg(F.count("*").alias("shared"), F.min(F.least("left", "left_b")).alias("left")))
    return pairs.where(F.col("shared") - 1 + F.col("left") >= _needed(F.col("sizes"), percent)).select("a", "b")


def similar_documents(docs: DataFrame, id: str = "doc_id", text: str = "text", size: int = 5,
                      percent: int = 75) -> DataFrame:
    """``(id, n_shingles, component_id)`` for every row of ``docs``.

    Two documents are linked when they share at least ``percent`` of the distinct
    ``size``-word shingles that either holds (A to Z in lower case; a text with fewer words
    is one shingle). ``component_id`` is the smallest id reachable over links. Texts that
    are null or without words have no shingles and stay alone. Rows with a null or a
    repeated id are documents of their own; a null id never names a group that has another.
    """
    docs = docs.select(F.col(id).alias("id"), text_bytes(text).alias("text"))
    id_type = docs.schema["id"].dataType.simpleString()
    about = staged(docs.mapInArrow(lambda x: _described(x, size), f"id {id_type}, size bigint, sampled bigint, `set` bigint"),
                   "shingle-sets")
    sets = _candidates(docs, about, size, percent)
    lists = staged(_index_lists(sets, percent), "index-lists")

    compared = lambda pairs: staged(_compared(pairs, sets, percent), "set-links")
    known = compared(_leader_pairs(lists, percent))
    groups = components(known.where("linked").select("a", "b"))
    # A group found so far counts as one node.
    joined = lambda more: components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(
        more.where("linked").select("a", "b")))
    more = compared(_unknown(_more_leader_pairs(lists, groups), known))
    groups = joined(more)
    groups = joined(compared(_unknown(_remaining_pairs(lists, known, groups, percent), known.union(more))))

    rows = about.join(groups.withColumnRenamed("node", "set"), "set", "left").select(
        "id", "size", F.when(F.col("size") > 0, F.coalesce("component", "set")).alias("group"))
    named = rows.where("group is not null").groupBy("group").agg(F.min("id").alias("smallest"))
    return rows.join(named, "group", "left").select(
        F.col("id").alias(id), F.col("size").alias("n_shingles"), F.coalesce("smallest", "id").alias("component_id"))
