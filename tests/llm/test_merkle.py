"""The Merkle manifest against a tree built directly from the definition."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tessera.llm import merkle

COLUMNS = ["doc_id", "source", "text"]


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes, at, value):
    """Root with ``value`` at place ``at``, and the siblings on the way."""
    nodes, siblings = [*nodes[:at], value, *nodes[at + 1:]], []
    while len(nodes) > 1:
        first = at - at % 3
        siblings += [n for i, n in enumerate(nodes[first:first + 3]) if i != at - first]
        nodes = [digest(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
        at //= 3
    return nodes[0], siblings


def expected(rows, found):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    order = lambda r: (r[0] is not None, r[0] or 0, leaf(r))
    groups = {s: sorted((r for r in rows if r[1] == s), key=order) for s in sources}
    subroots = [climb([leaf(r) for r in groups[s]], 0, leaf(groups[s][0]))[0] for s in sources]
    root = climb(subroots, 0, subroots[0])[0] if subroots else None
    out = []
    for k, s in enumerate(sources):
        leaves = [leaf(r) for r in groups[s]]
        for i, r in enumerate(groups[s]):
            _, inner = climb(leaves, i, leaves[i])
            _, outer = climb(subroots, k, subroots[k])
            changed, _ = climb(leaves, i, leaf([r[0], r[1], found(r[2])]))
            folded, _ = climb(subroots, k, changed)
            out.append((r[0], leaves[i], subroots[k], root, digest(*inner, *outer), folded, folded == root))
    return sorted(out, key=str)


def table(n):
    """Made-up documents; one source holds most of them, some fields are null."""
    names = ["a", "a", "a", "é", None, "", "b,c"]
    rows = [(i * 7 % 1000, names[i % 7] if i % 3 else "a", None if i % 11 == 0 else f"line {i}\n" * (i % 4)) for i in range(n)]
    return [*rows, (None, "a", "no id"), (None, None, None), (5, "a", "same id"), (5, "a", "same id"), (1, "alone", "x\n")]


@pytest.mark.parametrize("n", [0, 60])
@pytest.mark.parametrize("levels", [1, 2, 8])
def test_equals_direct_tree(spark, n, levels):
    rows = table(n)
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, source string, text string, tree int")
    got = merkle.prove(docs.repartition(5), COLUMNS, {"text": F.replace("text", F.lit("\n"), F.lit(""))},
                       levels=levels).collect()
    assert sorted(map(tuple, got), key=str) == expected(rows, lambda t: t and t.replace("\n", ""))


def test_nothing_changed_or_nothing_there(spark):
    docs = spark.createDataFrame([(1, None, "only one")], "doc_id long, source string, text string")
    one = merkle.prove(docs, COLUMNS).first()
    assert one.verified and one.leaf == one.subroot == one.root == one.folded_root and one.proof_sha256 == digest("")
    assert merkle.prove(docs.limit(0), COLUMNS).count() == 0
