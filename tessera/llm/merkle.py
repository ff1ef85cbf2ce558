"""A Merkle manifest of a table: one root digest, and for every document the proof of it.

The documents of each group, in the order of their ids, are the leaves of a tree in which
three neighbours share a parent; the groups' roots are the leaves of a last tree above. A
task builds an aligned block of up to 6,561 leaves. The tops of the blocks are the leaves
of the next, much smaller round, until one node is left; then the way back down tells
every block what surrounds it on the way to the root.

Trees are persistent: a changed leaf makes a new version that copies only the nodes above it
and shares all others with the tree it came from. What a version copies inside its block is
continued through the surroundings of the block, so no version needs the whole tree.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.staging import staged

RUN = 3
#: Levels that one task builds.
LEVELS = 8

_RUNS = "array<struct<before string, after string>>"
_ABOVE = f"tree string, place bigint, around {_RUNS}, subroot string, root string"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


class Tree:
    """The nodes over some neighbouring leaves, level by level."""

    def __init__(self, leaves: list[str], total: int, levels: int):
        """Up to ``levels`` levels; ``total`` leaves, these among them, are joined in the whole tree."""
        self.levels = [leaves]
        for _ in range(levels):
            if total == 1:
                break
            below, total = self.levels[-1], -(-total // RUN)
            self.levels.append([digest("".join(below[i:i + RUN])) for i in range(0, len(below), RUN)])

    @property
    def top(self) -> str:
        return self.levels[-1][0]

    def around(self, at: int) -> list[tuple[str, str]]:
        """What stands before and after a leaf and its ancestors in their runs."""
        out = []
        for level in self.levels[:-1]:
            first = at - at % RUN
            out.append(("".join(level[first:at]), "".join(level[at + 1:first + RUN])))
            at //= RUN
        return out

    def changed(self, at: int, leaf: str) -> list[str]:
        """The version with another leaf: the leaf and the copied ancestors up to the top."""
        path = [leaf]
        for level in self.levels[:-1]:
            run = level[at - at % RUN:at - at % RUN + RUN]
            run[at % RUN] = path[-1]
            path.append(digest("".join(run)))
            at //= RUN
        return path


def _block(nodes: pa.Table, levels: int) -> tuple[Tree, pa.Table]:
    nodes = nodes.sort_by("place")
    return Tree(nodes["node"].to_pylist(), nodes["total"][0].as_py(), levels), nodes


def _top(nodes: pa.Table, levels: int) -> pa.Table:
    """The top of a block, which is a leaf of the next round."""
    tree, nodes = _block(nodes, levels)
    size = RUN ** levels
    return pa.table({"tree": nodes["tree"][:1], "place": [nodes["place"][0].as_py() // size],
                     "total": [-(-nodes["total"][0].as_py() // size)],
                     "node": pa.array([tree.top], pa.string())})


def _descend(nodes: pa.Table, above: pa.Table, levels: int) -> pa.Table:
    """What surrounds each leaf of a block up to the root."""
    tree, nodes = _block(nodes, levels)
    rest = [(a["before"], a["after"]) for a in above["around"][0].as_py()]
    around = [[{"before": a, "after": b} for a, b in tree.around(i) + rest] for i in range(len(nodes))]
    kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
    same = lambda name: pa.array([above[name][0].as_py()] * len(nodes), pa.string())
    return pa.table({"tree": nodes["tree"], "place": nodes["place"], "around": pa.array(around, kind),
                     "subroot": same("subroot"), "root": same("root")})


def _proofs(nodes: pa.Table, above: pa.Table, levels: int) -> pa.Table:
    """Proof of each document and the root that follows from the leaf found now."""
    tree, nodes = _block(nodes, levels)
    rest = [(a["before"], a["after"]) for a in above["around"][0].as_py()]
    upper = "".join(a + b for a, b in rest)
    proofs, roots = [], []
    for i, leaf in enumerate(nodes["found"].to_pylist()):
        proofs.append(digest("".join([a + b for a, b in tree.around(i)]) + upper))
        top = tree.changed(i, leaf)[-1]
        for before, after in rest:
            top = digest(before + top + after)
        roots.append(top)
    same = lambda name: pa.array([above[name][0].as_py()] * len(nodes), pa.string())
    return pa.table({"id": nodes["id"], "leaf": nodes["node"], "subroot": same("subroot"), "root": same("root"),
                     "proof_sha256": pa.array(proofs, pa.string()), "folded_root": pa.array(roots, pa.string())})


def _placed(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with their place in their tree, from 0, and the number of rows in it."""
    rows = staged(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                  .withColumn("number", F.monotonically_increasing_id()), "sorted-leaves")
    part = F.shiftright("number", 33)      # the task that wrote the row
    parts = rows.groupBy("tree", part.alias("part")).agg(F.min("number").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = staged(parts.select("tree", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
                                F.sum("n").over(tree).alias("total")), "sorted-parts")
    return (rows.withColumn("part", part).join(parts, ["tree", "part"])
            .withColumn("place", F.col("number") + F.col("shift")).drop("number", "part", "shift"))


def _in_blocks(nodes: DataFrame, levels: int):
    return nodes.groupBy("tree", F.floor(F.col("place") / RUN ** levels).alias("block"))


def _with_above(nodes: DataFrame, above: DataFrame, function: Callable, levels: int, schema: str) -> DataFrame:
    """``function`` of each block of nodes and what surrounds the top of the block."""
    both = _in_blocks(nodes, levels).cogroup(above.groupBy("tree", "place"))
    return both.applyInArrow(lambda n, a: function(n, a, levels), schema)


def _rounds(leaves: DataFrame, levels: int) -> list[DataFrame]:
    """The leaves of every round; each tree is a single node in the last one."""
    rounds = [leaves.select("tree", "place", "total", "node")]
    while (rounds[-1].agg(F.max("total")).first()[0] or 1) > 1:
        tops = _in_blocks(rounds[-1], levels).applyInArrow(lambda n: _top(n, levels), "tree string, place bigint, total bigint, node string")
        rounds.append(staged(tops, "tree-nodes"))
    return rounds


def _above(rounds: list[DataFrame], above: DataFrame, levels: int) -> DataFrame:
    """What surrounds the blocks of the first round, given what surrounds the nodes of the last."""
    for nodes in reversed(rounds[1:-1]):
        above = staged(_with_above(nodes, above, _descend, levels, _ABOVE), "tree-nodes")
    return above


def leaf(columns: list[str], found: dict[str, Column] | None = None) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and its text; ``-`` for null."""
    text = [(found or {}).get(c, F.col(f"`{c}`")).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in text)), 256)


def prove(docs: DataFrame, columns: list[str], found: dict[str, Column] | None = None, id: str = "doc_id",
          group: str = "source", levels: int = LEVELS) -> DataFrame:
    """``(id, leaf, subroot, root, proof_sha256, folded_root, verified)`` for every row of ``docs``.

    A leaf is the digest of ``columns``. ``subroot`` is the root of the row's ``group`` (null is
    a group of its own, the first), ``root`` that of the table. ``proof_sha256`` is the digest of
    all sibling nodes from the leaf to the root. ``found`` gives columns as they are found later;
    ``folded_root`` follows from these and the siblings, and equals ``root`` if nothing changed.
    A task builds ``levels`` levels of a tree, so it holds up to ``3 ** levels`` leaves.

    Rows stand by ascending id, null first; rows with the same id by their digest. An empty table
    gives no rows.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit(""))
    rows = staged(docs.select(F.col(f"`{id}`").alias("id"), tree.alias("tree"), leaf(columns).alias("node"),
                              leaf(columns, found).alias("found"), F.monotonically_increasing_id().alias("row")), "leaves")
    leaves = staged(_placed(rows, "id", "node", "row"), "leaves")
    groups = _rounds(leaves, levels)
    subroots = staged(_placed(groups[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "node"), "group"), "subroots")
    whole = _rounds(subroots, levels)

    # From the root down to what surrounds every subroot, then every block of documents.
    above = whole[-1].select("tree", "place", F.array().cast(_RUNS).alias("around"), F.lit("").alias("subroot"), F.col("node").alias("root"))
    above = _with_above(whole[0], _above(whole, above, levels), _descend, levels, _ABOVE)
    above = staged(above.select("place", "around", "root").join(subroots.select("place", "group", "node"), "place").select(
        F.col("group").alias("tree"), F.lit(0).cast("bigint").alias("place"), "around", F.col("node").alias("subroot"), "root"), "subroots")
    kind = rows.schema["id"].dataType.simpleString()
    out = _with_above(leaves, _above(groups, above, levels), _proofs, levels,
                      f"id {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
    return out.select(F.col("id").alias(id), "leaf", "subroot", "root", "proof_sha256", "folded_root",
                      (F.col("folded_root") == F.col("root")).alias("verified"))
