"""Product codes for vectors: a codebook per part of the vector, refined over all rows.

Each round of refinement gives every part of every vector its nearest codebook
entry and moves the entries to the mean of their parts. Most parts keep their
entry, and bounds prove that without measuring again: a part's distances are
kept with the round in which they were measured, and since then an entry has
moved by the length of its net displacement, which the history of codebooks
gives exactly and which is shorter than the sum of its steps. Only parts whose
bounds leave a choice are compared with all entries again.

All components are whole numbers, so distances, ties and means are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, functions as F

from ordercash.llm.top_k import whole_steps
from ordercash.session import staged

# Per row: the assigned entry of each part, the round in which its distances were measured, the distance
# to that entry and the least distance to any other.
STATE = "steps array<long>, entry array<short>, stamp array<short>, near array<double>, far array<double>"
BOUNDS = ["entry", "stamp", "near", "far"]
SLACK = 1e-9  # relative room for rounding in the bounds
LIMIT = 1 << 28  # components below this keep every squared distance within 64 bits


def exact_scan(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of parts (rows) to all entries."""
    out = np.empty((len(parts), len(entries)), dtype=np.int64)
    for j, entry in enumerate(entries):
        difference = parts - entry
        out[:, j] = np.einsum("ij,ij->i", difference, difference)
    return out


def moved(history: list[np.ndarray]) -> np.ndarray:
    """How far each entry of the last codebooks lies from its place in every earlier round: (round, part, entry)."""
    return np.sqrt(((np.stack(history) - history[-1]).astype(np.float64) ** 2).sum(axis=-1))


def assign(parts: np.ndarray, state: tuple[np.ndarray, ...] | None, history: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    """New state of the rows for the last codebooks of ``history``; ``parts`` is (row, part, position)."""
    n, m, _ = parts.shape
    now = len(history) - 1
    if state is None:
        entry, stamp = np.zeros((n, m), dtype=np.int16), np.zeros((n, m), dtype=np.int16)
        near, far = np.full((n, m), np.inf), np.zeros((n, m))
    else:
        entry, stamp, near, far = (x.copy() for x in state)
    drift = moved(history)
    for p in range(m):
        since, mine = drift[stamp[:, p], p], entry[:, p]
        own = since[np.arange(n), mine]
        since[np.arange(n), mine] = 0
        open_rows = np.flatnonzero(~((near[:, p] + own) * (1 + SLACK) < (far[:, p] - since.max(axis=1)) * (1 - SLACK)))
        if len(open_rows) == 0:
            continue
        squared = exact_scan(parts[open_rows, p], history[-1][p])
        best = squared.argmin(axis=1)
        at = np.arange(len(open_rows))
        near[open_rows, p] = np.sqrt(squared[at, best])
        if squared.shape[1] > 1:
            squared[at, best] = np.iinfo(np.int64).max
            far[open_rows, p] = np.sqrt(squared.min(axis=1))
        else:
            far[open_rows, p] = np.inf
        entry[open_rows, p], stamp[open_rows, p] = best, now
    return entry, stamp, near, far


def _matrix(batch: pa.RecordBatch, name: str, m: int) -> np.ndarray:
    """An array column of equal lengths as (row, part) or, for vectors, (row, part, position)."""
    values = batch.column(name).flatten().to_numpy(zero_copy_only=False)
    return values.reshape(batch.num_rows, m, -1) if name == "steps" else values.reshape(batch.num_rows, m)


def _lists(matrix: np.ndarray) -> pa.Array:
    ends = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(matrix.ravel()))


def _assigner(history: list[np.ndarray], m: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows == 0:
                continue
            state = tuple(_matrix(batch, name, m) for name in BOUNDS) if "entry" in batch.schema.names else None
            found = assign(_matrix(batch, "steps", m), state, history)
            kept = ["vec_id", "label", "steps"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *map(_lists, found)], names=kept + BOUNDS)
    return run


def _summer(m: int, size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One row per task: how many parts each entry has, and the sums of their components."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows == 0:
                continue
            parts, entry = _matrix(batch, "steps", m), _matrix(batch, "entry", m)
            if total is None:
                total = np.zeros((m, size, 1 + parts.shape[2]), dtype=np.int64)
            for p in range(m):
                for j in np.unique(entry[:, p]):
                    chosen = parts[entry[:, p] == j, p]
                    total[p, j, 0] += len(chosen)
                    total[p, j, 1:] += chosen.sum(axis=0)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], type=pa.list_(pa.int64()))], names=["total"])
    return run


def _coder(codebooks: np.ndarray, m: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows == 0:
                continue
            parts, entry = _matrix(batch, "steps", m), _matrix(batch, "entry", m)
            difference = parts - codebooks[np.arange(m), entry]
            error = np.einsum("ijk,ijk->i", difference, difference)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array([row.tobytes().hex() for row in entry.astype(np.uint8)]), pa.array(error)],
                names=["vec_id", "label", "code", "error"])
    return run


def compress_vectors(vectors: DataFrame, vector: str = "embedding", label: str = "label", parts: int = 8,
                     entries: int = 16, rounds: int = 6, steps: int = 4096) -> DataFrame:
    """Codes of all vectors with the error of each: vec_id, label, code, error, label_error, codebooks_sha256.

    Components become whole numbers of 1/``steps``, rounded down, and vectors
    are cut into ``parts`` equal pieces. The codebook of a part starts as that
    part of the ``entries`` rows with the least vec_ids. ``rounds`` times every
    part is assigned to its nearest entry (ties: the lower index) and every
    entry becomes the mean of its parts, rounded down; an entry without parts
    stays. A last assignment gives ``code``, two hex digits per part, and
    ``error``, the squared distances summed over the parts. ``label_error``
    sums the error of equal labels (nulls together), and
    ``codebooks_sha256`` is the digest of all final components.

    Rows with a null vector or a component that is null or not finite are left
    out, as are vectors whose length differs from that of the row with the
    least vec_id. Repeated rows each count; a repeated vec_id starts one entry
    only; null vec_ids start none, unless no row has one. Fewer rows than
    ``entries`` give a smaller codebook, and no rows no result. Components of
    2**28 steps or more are an error, since distances would overflow.

    Each round reads the rows once and shuffles only one total per task. The
    rows with their bounds stay in executor storage, on disk where memory is
    short; those of a lost executor are worked out again from the input.
    """
    if not 1 <= entries <= 256 or rounds < 1:
        raise ValueError("a codebook has 1 to 256 entries and at least one round")
    rows = vectors.select(F.col("vec_id").cast("long"), F.col(label).alias("label"),
                          whole_steps(F.col(vector), steps).alias("steps")).filter("steps is not null and size(steps) > 0")
    first = _first_vectors(rows, entries)
    if not first:
        return _result(vectors, label, None)
    length = len(first[0])
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    rows = rows.filter(F.size("steps") == length).withColumn("steps", _checked(F.col("steps")))
    start = np.array([v for v in first if len(v) == length], dtype=np.int64)
    history = [start.reshape(len(start), parts, -1).transpose(1, 0, 2)]

    names = "vec_id long, " + f"label {dict(rows.dtypes)['label']}, "
    held = rows
    for _ in range(rounds):
        before, held = held, held.mapInArrow(_assigner(list(history), parts), names + STATE).persist(StorageLevel.MEMORY_AND_DISK)
        totals = held.mapInArrow(_summer(parts, len(start)), "total array<long>").select(F.posexplode("total").alias("at", "n")) \
            .groupBy("at").agg(F.sum("n").alias("n")).collect()  # one number per component of the codebooks
        if before is not rows:
            before.unpersist()
        total = np.zeros(parts * len(start) * (1 + length // parts), dtype=np.int64)
        for at, n in totals:
            total[at] = n
        total = total.reshape(parts, len(start), -1)
        count = total[:, :, :1]
        history.append(np.where(count > 0, total[:, :, 1:] // np.maximum(count, 1), history[-1]))

    last = held.mapInArrow(_assigner(list(history), parts), names + STATE)
    coded = staged(last.mapInArrow(_coder(history[-1], parts), names + "code string, error long"), "codes")
    held.unpersist()
    return _result(coded, "label", sha256(",".join(map(str, history[-1].ravel().tolist())).encode()).hexdigest())


def _checked(steps: Column) -> Column:
    small = F.forall(steps, lambda x: F.abs(x) < LIMIT)
    return F.when(small, steps).otherwise(F.raise_error(F.lit(f"vector components must stay below {LIMIT} steps")))


def _first_vectors(rows: DataFrame, entries: int) -> list[list[int]]:
    """The vectors of the least vec_ids, one each; of a null one only if there is no other."""
    least = rows.filter("vec_id is not null").groupBy("vec_id").agg(F.min("steps").alias("steps")).orderBy("vec_id").limit(entries)
    found = [r["steps"] for r in least.collect()]
    return found or [r["steps"] for r in rows.select("steps").orderBy("steps").limit(1).collect()]


def _result(coded: DataFrame, label: str, digest: str | None) -> DataFrame:
    if digest is None:
        return coded.filter(F.lit(False)).select(
            F.col("vec_id").cast("long"), F.col(label).alias("label"), F.lit("").alias("code"), F.lit(0).cast("long").alias("error"),
            F.lit(0).cast("long").alias("label_error"), F.lit("").alias("codebooks_sha256"))
    sums = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(sums, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "label", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
