"""Vector codes against a direct search over all entries."""

from hashlib import sha256

import numpy as np
import pytest

from tessera.llm import vector_codes


@pytest.mark.parametrize("n, k, size, reach", [(700, 256, 16, 300), (300, 40, 3, 4), (5, 1, 2, 9), (600, 256, 1, 50), (200, 90, 4, 1 << 26)])
def test_nearest_equals_full_search(n, k, size, reach):
    rng = np.random.default_rng(n)
    points, entries = rng.integers(-reach, reach, (n, size)), rng.integers(-reach, reach, (k, size))
    entries[k // 2:] = entries[:k - k // 2]       # equally near entries
    all_pairs = ((points[:, None].astype(object) - entries[None]) ** 2).sum(2)
    found, distance = vector_codes.nearest(points, entries)
    assert found.tolist() == [min(range(k), key=lambda j: (row[j], j)) for row in all_pairs]
    assert distance.tolist() == [min(row) for row in all_pairs]


def direct(rows, entries, rounds):
    """(id, code, error) of every usable row and the digest of the codebooks."""
    kept = sorted((r for r in rows if r[1] and len(r[1]) == 8 and all(x is not None and np.isfinite(x) for x in r[1])),
                  key=lambda r: r[0])
    points = np.array([np.floor(np.array(v, np.float64) * 1024).astype(np.int64).reshape(4, 2) for _, v, _ in kept])
    books = points[:entries].transpose(1, 0, 2).copy()
    find = lambda: ((points[:, :, None] - books[None]) ** 2).sum(3)
    for _ in range(rounds):
        best = find().argmin(2)
        for part in range(4):
            for e in range(books.shape[1]):
                mine = points[best[:, part] == e, part]
                if len(mine):
                    books[part, e] = mine.sum(0) // len(mine)
    far = find()
    codes = {r[0]: ("".join(f"{i:02x}" for i in far[k].argmin(1)), int(far[k].min(1).sum())) for k, r in enumerate(kept)}
    return codes, sha256(",".join(map(str, books.ravel())).encode()).hexdigest()


def test_codes_and_codebooks(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(np.float32(x)) for x in rng.normal(size=8).round(1)], i % 3) for i in range(120)]
    rows += [(200, None, 1), (201, [], 1), (202, [1.0] * 7 + [None], 1), (203, [float("nan")] * 8, None), (204, [float("inf")] * 8, 2),
             (205, [1.0] * 4, 0), (206, rows[0][1], None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, code int")
    want, digest = direct(rows, 16, 3)
    got = vector_codes.compress(table.repartition(5), entries=16, rounds=3).collect()
    assert {r.vec_id: (r.code, r.error) for r in got} == want and {r.codebooks_sha256 for r in got} == {digest}
    assert vector_codes.compress(table.limit(0)).count() == 0
    assert vector_codes.compress(table.where("embedding is null")).count() == 0
