"""Fingerprints of texts from prefix hashes: equal texts, and how much of two texts is the same.

The polynomial hash of every prefix, modulo two primes, gives the hash of any
span in one step. A fingerprint keeps the prefix hashes at a few places only,
chosen by the characters just before them, so that texts with a passage in
common keep the same places in it. Two fingerprints can then still compare any
span between kept places, and find how far two texts agree from a common place
on by binary search.
"""

from __future__ import annotations

from base64 import b64decode, b64encode
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

PRIMES = (2_147_483_647, 2_147_483_629)  # the two largest below 2**31
BASES = (1_000_003_441, 1_220_703_125)  # any numbers well above the largest code point
WINDOW = 16  # characters that decide whether a place is kept
PLACES = 32  # about how many places are kept: half of it to all of it
MOST_PLACES = 128
SEGMENT = 1 << 18  # prefix hashes are worked out this many characters at a time
PLACE = np.dtype([("at", "<u4"), ("window", "<u4"), ("first", "<u4"), ("second", "<u4")])

SCHEMA = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")


def _powers(base: int, prime: int) -> np.ndarray:
    out = np.ones(1, dtype=np.int64)
    while len(out) <= SEGMENT:
        out = np.concatenate([out, out * pow(base, len(out), prime) % prime])
    return out[:SEGMENT + 1]


POWERS = [_powers(base, prime) for base, prime in zip(BASES, PRIMES, strict=True)]
INVERSES = [_powers(pow(base, -1, prime), prime) for base, prime in zip(BASES, PRIMES, strict=True)]


class PrefixHashes:
    """Hashes of all prefixes of a text; ``values[m][k]`` is that of the first k characters modulo prime m."""

    def __init__(self, values: list[np.ndarray]):
        self.values = values
        self.length = len(values[0]) - 1

    @classmethod
    def of(cls, text: str) -> PrefixHashes:
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
        values = [np.zeros(len(codes) + 1, dtype=np.uint32) for _ in PRIMES]
        for out, prime, powers, inverses in zip(values, PRIMES, POWERS, INVERSES, strict=True):
            for start in range(0, len(codes), SEGMENT):
                part = codes[start:start + SEGMENT].astype(np.int64) + 1
                n = len(part)
                total = np.cumsum(part * inverses[1:n + 1] % prime) % prime + int(out[start])
                out[start + 1:start + n + 1] = total % prime * powers[1:n + 1] % prime
        return cls(values)

    def spliced(self, keep: int, other: PrefixHashes, length: int) -> PrefixHashes:
        """Those of the first ``keep`` characters followed by the first ``length`` of ``other``."""
        out = []
        for mine, theirs, prime, powers in zip(self.values, other.values, PRIMES, POWERS, strict=True):
            joined = np.concatenate([mine[:keep + 1], theirs[1:length + 1]])
            head = int(mine[keep])
            for start in range(0, length, SEGMENT):
                n = min(SEGMENT, length - start)
                shifted = powers[1:n + 1] * head % prime
                joined[keep + start + 1:keep + start + n + 1] = (shifted + theirs[start + 1:start + n + 1]) % prime
                head = int(shifted[-1])
            out.append(joined)
        return PrefixHashes(out)

    def span(self, start: int, length: int) -> tuple[int, ...]:
        return tuple((int(v[start + length]) - int(v[start]) * pow(base, length, prime)) % prime
                     for v, base, prime in zip(self.values, BASES, PRIMES, strict=True))

    def common_extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """How many characters from ``start`` on equal those of ``other`` from ``other_start`` on."""
        least, most = 0, min(self.length - start, other.length - other_start)
        while least < most:
            middle = (least + most + 1) // 2
            if self.span(start, middle) == other.span(other_start, middle):
                least = middle
            else:
                most = middle - 1
        return least

    def windows(self) -> np.ndarray:
        """The hash of the ``WINDOW`` characters before each place, fewer near the start."""
        first, prime = self.values[0].astype(np.int64), PRIMES[0]
        out = first.copy()
        out[WINDOW:] = (first[WINDOW:] - first[:-WINDOW] * int(POWERS[0][WINDOW])) % prime
        return out

    def fingerprint(self) -> str:
        """The prefix hashes at kept places and at the end, and the level that says how rare kept places are."""
        level = max(0, int(self.length // PLACES).bit_length())
        windows = self.windows()
        at = np.flatnonzero(windows[1:-1] < PRIMES[0] >> level) + 1
        while len(at) > MOST_PLACES:  # text that repeats itself
            level += 1
            at = at[windows[at] < PRIMES[0] >> level]
        at = np.append(at, self.length)
        places = np.empty(len(at), dtype=PLACE)
        places["at"], places["window"] = at, windows[at]
        places["first"], places["second"] = self.values[0][at], self.values[1][at]
        return b64encode(bytes([level]) + places.tobytes()).decode()


class Places:
    """A fingerprint read back."""

    def __init__(self, fingerprint: str):
        data = b64decode(fingerprint)
        self.level = data[0]
        self.places = np.frombuffer(data[1:], dtype=PLACE).tolist()
        self.length = self.places[-1][0]

    def at_level(self, level: int) -> list[tuple[int, int, int, int]]:
        """The start, the places kept at ``level`` too, and the end."""
        least = PRIMES[0] >> level
        return [(0, -1, 0, 0), *(p for p in self.places[:-1] if p[1] < least), self.places[-1]]


def _same_span(a0: tuple, a1: tuple, b0: tuple, b1: tuple) -> bool:
    length = a1[0] - a0[0]
    return length == b1[0] - b0[0] and all(
        (a1[m] - b1[m] - (a0[m] - b0[m]) * pow(BASES[m - 2], length, PRIMES[m - 2])) % PRIMES[m - 2] == 0 for m in (2, 3))


def likeness(one: str, other: str) -> float:
    """The share of the longer text that the shorter one has too, in the same order, judged by fingerprints.

    From a place that both texts keep, binary search finds the last place up
    to which they agree; then the next common place is looked up. Equal texts
    give 1, texts without a common place 0, two empty texts 1.
    """
    if one == other:
        return 1.0
    f, g = Places(one), Places(other)
    level = max(f.level, g.level)
    a, b = f.at_level(level), g.at_level(level)
    where: dict[int, list[int]] = {}
    for j, place in enumerate(b[:-1]):
        where.setdefault(place[1], []).append(j)
    i = j = common = 0
    end_a = end_b = 0  # what lies before these is compared
    while i < len(a) - 1:
        j = next((k for k in where.get(a[i][1], ()) if k >= j), j)
        if a[i][1] == b[j][1]:
            common += min(WINDOW, a[i][0] - end_a, b[j][0] - end_b)  # the characters that made it a place
            least, most = 0, min(len(a) - i, len(b) - j) - 1
            while least < most:
                middle = (least + most + 1) // 2
                if _same_span(a[i], a[i + middle], b[j], b[j + middle]):
                    least = middle
                else:
                    most = middle - 1
            common += a[i + least][0] - a[i][0]
            i, j = i + least, j + least
            end_a, end_b = a[i][0], b[j][0]
            if j == len(b) - 1:
                break
        i += 1
    return common / max(f.length, g.length, 1)


def _ordered_with_next(docs: DataFrame) -> DataFrame:
    """Documents in buckets of descending doc_id, each bucket followed by the first document of the next one.

    The ids alone decide the buckets; texts are shuffled once. Null ids come last.
    """
    spark = docs.sparkSession
    least = F.lit(np.iinfo(np.int64).min)
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), least).alias("key"), F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # One id per bucket reaches the driver: its greatest.
    heads = rows.select("key").repartitionByRange(tasks, F.desc("key")).groupBy(F.spark_partition_id()).agg(F.max("key")).collect()
    heads = np.array(sorted((r[1] for r in heads), reverse=True), dtype=np.int64)
    count = len(heads)

    @F.pandas_udf("struct<bucket:int,head:boolean>")
    def place(key: pd.Series) -> pd.DataFrame:
        bucket = count - 1 - np.searchsorted(heads[::-1], key.to_numpy())  # heads that are no less, from 0
        return pd.DataFrame({"bucket": bucket.astype(np.int32), "head": heads[bucket] == key.to_numpy()})

    own = F.struct(F.col("place.bucket"), F.lit(False).alias("guest"))
    before = F.struct(F.pmod(F.col("place.bucket") - 1, F.lit(max(count, 1))).alias("bucket"), F.lit(True).alias("guest"))
    return (rows.withColumn("place", place("key"))
                .withColumn("p", F.explode(F.when(F.col("place.head"), F.array(own, before)).otherwise(F.array(own))))
                .select("p.bucket", "p.guest", "key", "doc_id", "text")
                .repartitionById(tasks, "bucket").sortWithinPartitions("bucket", "guest", F.desc("key"), "text"))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited version of it, and how alike they are.

    ``docs`` has doc_id and text; other columns are ignored. In the edited
    version the last half of the characters (rounded down) gives way to as
    many from the start of the next document in descending order of doc_id, or
    to all of that document if it is shorter; the last document is followed by
    the first. ``near_edited`` and ``near_next`` compare a document's
    fingerprint with that of its edited version and of the next document, from
    0 to 1 (see ``likeness``).

    Null texts are empty. Equal doc_ids are ordered by text and null ones come
    last, so repeated rows follow each other. No rows give no rows.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None  # the document whose next one has not come yet: bucket, doc_id, text, hashes, fingerprint
        for frame in frames:
            out = []
            for bucket, guest, doc_id, text in frame[["bucket", "guest", "doc_id", "text"]].itertuples(index=False):
                if guest and held is None:
                    continue  # a further row of the same id
                hashes = PrefixHashes.of(text)
                fingerprint = hashes.fingerprint()
                if held is not None:
                    _, own_id, own, own_hashes, own_fingerprint = held
                    half = len(own) // 2
                    edited = own[:len(own) - half] + text[:half]
                    changed = own_hashes.spliced(len(own) - half, hashes, min(half, len(text))).fingerprint()
                    out.append((None if pd.isna(own_id) else int(own_id), len(own), sha256(edited.encode()).hexdigest(),
                                own_fingerprint, changed, likeness(own_fingerprint, changed), likeness(own_fingerprint, fingerprint)))
                held = None if guest else (bucket, doc_id, text, hashes, fingerprint)
            if out:
                yield pd.DataFrame(out, columns=[c.split()[0] for c in SCHEMA.split(", ")]).astype({"doc_id": "Int64"})

    return _ordered_with_next(docs).mapInPandas(run, SCHEMA)
