"""Similar documents in large families of near copies, whose similarities lie around the limit."""

import random

import numpy as np
import pytest

from tessera.llm import ngram_join


def family(rng: random.Random, members: int) -> list[str]:
    """Made-up texts: copies of one text with words replaced, cut off or added."""
    vocabulary = [f"w{i}" for i in range(60)]
    base = rng.choices(vocabulary, k=rng.randint(20, 90))
    out = []
    for _ in range(members):
        text = list(base)
        for _ in range(rng.randint(0, 1 + len(base) // 12)):
            text[rng.randrange(len(text))] = rng.choice(vocabulary)
        if rng.random() < 0.4:
            text = text[rng.randint(0, 12):] + rng.choices(vocabulary, k=rng.randint(0, 12))
        out.append(" ".join(text))
    return out


def components(texts: list[str], percent: int) -> list[int]:
    """Smallest row reachable over links, from the similarity of all pairs."""
    sets = [{tuple(w[k:k + 5]) for k in range(len(w) - 4)} for w in map(str.split, texts)]
    column = {s: i for i, s in enumerate({s for x in sets for s in x})}
    holds = np.zeros((len(texts), len(column)))
    for i, x in enumerate(sets):
        holds[i, [column[s] for s in x]] = 1
    shared, size = holds @ holds.T, holds.sum(1)
    linked = 100 * shared >= percent * (size[:, None] + size - shared)
    out = np.arange(len(texts))
    while True:
        least = np.where(linked, out, len(texts)).min(1)
        if (least == out).all():
            return out.tolist()
        out = least


@pytest.mark.parametrize("seed, percent", [(1, 75), (2, 75), (3, 60)])
def test_families_match_all_pairs(spark, seed, percent):
    rng = random.Random(seed)
    texts = [t for members in (400, 150, 40, 5, 1) for t in family(rng, members)]
    rng.shuffle(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(5)
    want = components(texts, percent)
    got = {r.doc_id: r.component_id for r in ngram_join.similar_documents(docs, percent=percent).collect()}
    assert got == dict(enumerate(want))
    assert len(set(want)) > 10
