"""Vector codes against a plain refinement that measures every distance."""

from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from ordercash.llm import compression
from ordercash.llm.compression import compress_vectors


def plain(rows, parts, entries, rounds, steps):
    """rows: (vec_id, vector, label), all usable."""
    x = np.array([np.floor(np.array(v, dtype=np.float64) * steps) for _, v, _ in rows]).astype(int)
    ids = np.array([i for i, _, _ in rows])
    d = x.shape[1] // parts
    first = x[np.argsort(ids, kind="stable")[:entries]]
    books = [first[:, p * d:(p + 1) * d].copy() for p in range(parts)]

    def nearest(p):
        part = x[:, p * d:(p + 1) * d]
        distance = ((part[:, None, :] - books[p][None]) ** 2).sum(-1)
        return part, distance.argmin(1), distance.min(1)

    for _ in range(rounds):
        for p in range(parts):
            part, code, _ = nearest(p)
            for j in range(len(books[p])):
                if (code == j).any():
                    books[p][j] = part[code == j].sum(0) // (code == j).sum()
    codes, errors = zip(*[nearest(p)[1:] for p in range(parts)], strict=True)
    error = sum(errors)
    label_error = defaultdict(int)
    for (_, _, label), e in zip(rows, error, strict=True):
        label_error[label] += e
    digest = sha256(",".join(str(v) for book in books for entry in book for v in entry).encode()).hexdigest()
    return {r[0]: ("".join(f"{c[k]:02x}" for c in codes), int(error[k]), int(label_error[r[2]]), digest) for k, r in enumerate(rows)}


def found(df):
    return {r.vec_id: (r.code, r.error, r.label_error, r.codebooks_sha256) for r in df.collect()}


@pytest.mark.parametrize(("n", "parts", "entries", "rounds"), [(400, 8, 16, 6), (60, 2, 5, 9), (7, 4, 16, 3), (1, 1, 1, 1)])
def test_codes_equal_a_plain_refinement(spark, n, parts, entries, rounds):
    rng = np.random.default_rng(n)
    centres = rng.normal(size=(6, 16)) * 0.3
    rows = [(int(i) * 3, (centres[rng.integers(6)] + rng.normal(size=16) * 0.1).tolist(), None if i % 5 == 0 else int(i % 3))
            for i in rng.permutation(n)]
    rows = rows + [(10_000 + i, v, 7) for i, (_, v, _) in enumerate(rows[:n // 4])]  # equal vectors under other ids
    odd = [(-1, None, 1), (-2, [0.1] * 15 + [None], 1), (-3, [float("nan")] * 16, 1), (-4, [float("inf")] * 16, 1), (5000, [], 1),
           (5001, [0.5] * 8, 1)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    df = df.selectExpr("*", "'clash' as entry", "1 as steps").repartition(3)
    assert found(compress_vectors(df, parts=parts, entries=entries, rounds=rounds)) == plain(rows, parts, entries, rounds, 4096)


def test_bounds_spare_most_scans():
    rng = np.random.default_rng(1)
    parts = (rng.normal(size=(8, 1, 4))[rng.integers(8, size=2000)] * 4000 + rng.normal(size=(2000, 1, 4)) * 300).astype(np.int64)
    history = [parts[:8].transpose(1, 0, 2)]
    state, scanned = None, []
    scan = compression.exact_scan
    for _ in range(6):
        count = []
        compression.exact_scan = lambda rows, entries, count=count: count.append(len(rows)) or scan(rows, entries)
        try:
            state = compression.assign(parts, state, history)
        finally:
            compression.exact_scan = scan
        scanned.append(sum(count))
        history.append(np.stack([np.stack([parts[state[0][:, 0] == j, 0].mean(axis=0).astype(np.int64) if (state[0][:, 0] == j).any()
                                           else history[-1][0][j] for j in range(8)])]))
    assert scanned[0] == 2000 and scanned[-1] < 1000


def test_repeated_rows_null_ids_and_no_rows(spark):
    schema = "vec_id long, embedding array<double>, label int"
    rows = spark.createDataFrame([(1, [0.0, 1.0], 1), (1, [0.0, 1.0], 1), (None, [0.5, 0.5], None)], schema)
    out = compress_vectors(rows, parts=2, entries=2, rounds=2).collect()
    assert sorted((r.vec_id is None, r.code) for r in out) == [(False, "0000"), (False, "0000"), (True, "0000")]
    assert compress_vectors(rows.filter("vec_id is null"), parts=2).count() == 1
    assert compress_vectors(rows.limit(0)).count() == 0
    with pytest.raises(Exception, match="stay below"):
        compress_vectors(spark.createDataFrame([(1, [1e9, 1.0], 1)], schema), parts=2).collect()
