"""Near-duplicate texts by SimHash fingerprints, linked with Golay-code fuzzy hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, functions as F

from ordercash.operators.relational import component_roots, join_spread, parts_held, with_group_values
from ordercash.session import staged

GOLAY = 0b110001110101  # generator polynomial of the perfect binary Golay code of length 23
CODE_BITS, CHECK_BITS = 23, 11
SEGMENTS = ((0, 21), (21, 21), (42, 22))  # first bit and length; together the 64 bits
MAX_BITS = 2
KEY_SEGMENT_BIT = 34  # a key holds the number of its intact segment from this bit on
SMALL_KEY = 40  # up to as many members, comparing all is less work than naming the values around each


def fingerprint(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """The 64-bit SimHash of a text over shingles of words, repeats included.

    Words are runs without ASCII white space, with A-Z in lower case. A text
    with fewer words than a shingle is one shingle; one without words is 0.
    A bit is set if it is set in more than half of the shingles' hashes.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False)) \
        if len(words) >= shingle_words else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), dtype="<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    set_in = bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_in > len(hashes), bitorder="little").view("<u8")[0])


def _remainder(values: np.ndarray) -> np.ndarray:
    """Remainders of polynomials over two elements by the generator."""
    values = values.copy()
    for bit in range(CODE_BITS - 1, CHECK_BITS - 1, -1):
        values ^= ((values >> bit) & 1) * (GOLAY << (bit - CHECK_BITS))
    return values


def _nearest_errors() -> np.ndarray:
    """For each remainder the only pattern of up to three wrong bits that has it."""
    patterns = np.array([sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(CODE_BITS), n)])
    table = np.zeros(1 << CHECK_BITS, dtype=np.int64)
    table[_remainder(patterns)] = patterns
    return table


NEAREST_ERRORS = _nearest_errors()
FLIPS = np.array([0] + [1 << bit for bit in range(CODE_BITS)], dtype=np.int64)


def near_codewords(values: np.ndarray) -> np.ndarray:
    """Indices of the codewords nearest to each value and to all values one bit away, one row per value.

    A row holds one or six different indices. Two values that differ in up
    to two bits have a value within one bit of both, hence a common index.
    """
    around = values[:, None] ^ FLIPS[None, :]
    return (around ^ NEAREST_ERRORS[_remainder(around)]) >> CHECK_BITS


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(position, key) pairs such that fingerprints within two bits share a key.

    Two wrong bits leave at least one of the three segments intact. A key
    joins an intact segment with a codeword index of the next segment, which
    forgives the wrong bits that may lie there.
    """
    parts = [((fingerprints >> np.uint64(start)) & np.uint64((1 << size) - 1)).astype(np.int64) for start, size in SEGMENTS]
    at, keys = [], []
    for i, part in enumerate(parts):
        index = np.sort(near_codewords(parts[(i + 1) % len(parts)]), axis=1)
        new = np.ones(index.shape, dtype=bool)
        new[:, 1:] = index[:, 1:] != index[:, :-1]
        key = (np.int64(i) << KEY_SEGMENT_BIT) | (part[:, None] << 12) | index
        at.append(np.nonzero(new)[0])
        keys.append(key[new])
    return np.concatenate(at), np.concatenate(keys)


def _keyed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        own = frame["fingerprint"].to_numpy(dtype=np.int64)
        at, keys = fuzzy_keys(own.view(np.uint64))
        yield pd.DataFrame({"fingerprint": own[at], "key": keys})


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Edges (a, b) that connect all different fingerprints within two bits of each other.

    Only fingerprints that share a fuzzy key are compared. The few members of
    a small key are compared with each other in one expression. Members of a
    large key are verified without listing pairs: each names itself and the
    values one bit away outside the segment that the key holds intact, and two
    of them name a common value exactly when they differ in at most two bits.
    Each value links those that name it to the least of them, so a large key
    costs a fixed number of rows per member.
    """
    keyed = prints.mapInPandas(_keyed, "fingerprint long, key long")
    held = staged(with_group_values(keyed, "key", "fingerprint", F.count(F.lit(1)).alias("n")).filter("n > 1"), "candidates")

    small = held.filter(F.col("n") <= SMALL_KEY).groupBy("key").agg(F.sort_array(F.collect_list("fingerprint")).alias("members"))
    near = F.expr(f"""flatten(transform(members, (x, i) -> transform(
        filter(slice(members, i + 2, {SMALL_KEY}), y -> bit_count(x ^ y) <= {MAX_BITS}), y -> struct(y as a, x as b))))""")
    links = small.select(F.explode(near).alias("link")).select("link.*")

    segments = F.array(*[F.struct(F.lit(start).alias("first"), F.lit(start + size - 1).alias("last")) for start, size in SEGMENTS])
    middle = F.expr("""concat(array(fingerprint), transform(
        filter(sequence(0, 63), i -> i not between intact.first and intact.last), i -> fingerprint ^ shiftleft(1L, i)))""")
    named = (held.filter(F.col("n") > SMALL_KEY)
                 .withColumn("intact", F.get(segments, F.shiftright("key", KEY_SEGMENT_BIT).cast("int")))
                 .select("fingerprint", "key", F.explode(middle).alias("middle")))
    least = named.groupBy("key", "middle").agg(F.min("fingerprint").alias("least"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    through = named.join(least, ["key", "middle"]).filter("fingerprint != least").select(
        F.col("fingerprint").alias("a"), F.col("least").alias("b"))
    return links.unionAll(through).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Per document its fingerprint (16 hexadecimal digits) and component_id.

    ``docs`` has doc_id and text; other columns are ignored. Documents link
    when their fingerprints differ in at most two bits; component_id is the
    smallest doc_id that links reach. Null and empty texts have fingerprint
    zero and link like any other. Repeated rows are returned each; a null
    doc_id never names a component unless it has no other document.

    Equal fingerprints are reduced to one before anything is compared, so a
    large group of copies costs no more than one document.
    """
    as_long = F.pandas_udf(lambda texts: pd.Series(
        [fingerprint(t, shingle_words) for t in texts], dtype="uint64").astype("int64"), "long")
    marked = staged(docs.select(F.col("doc_id").cast("long"), as_long(F.col("text").cast("string")).alias("fingerprint")),
                    "fingerprints")
    prints = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), parts_held("doc_id").alias("parts"))
    roots = component_roots(fingerprint_links(prints.select("fingerprint")), "a", "b").withColumnRenamed("a", "fingerprint")
    rooted = prints.join(roots, "fingerprint", "left").select(
        "fingerprint", "first_id", F.col("parts").alias("held"), F.coalesce("root", "fingerprint").alias("root"))
    named = staged(with_group_values(rooted, "root", "fingerprint", F.min("first_id").alias("component_id"))
                   .select("fingerprint", F.col("held").alias("parts"), "component_id"), "components")
    return join_spread(marked, named, "fingerprint", "doc_id").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
