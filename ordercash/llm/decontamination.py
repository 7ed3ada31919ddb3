"""Find passages of evaluation items in documents, allowing for a few changed words."""

from __future__ import annotations

import math
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from ordercash.session import ROW_KEY, staged, with_row_keys

WORD = re.compile(r"\w+")
LEAK_SCHEMA = "doc_id long, item_id long, first_word long, edits long"
FILTER_BITS = 22
MIX = np.uint32(2654435761)


class WordHashes(dict):
    """32-bit hashes of words, kept for the next text that has them."""

    def __missing__(self, word: str) -> int:
        if len(self) > 200_000:
            self.clear()
        value = self[word] = zlib.crc32(word.encode("utf-8", "surrogatepass")) | 1
        return value

    def of(self, text: str | None) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, WORD.findall((text or "").lower())), dtype=np.uint32)


def pair_slots(words: np.ndarray) -> np.ndarray:
    """The place of each pair of neighbouring words in a filter of fixed size."""
    return ((words[:-1] * MIX) ^ (words[1:] * np.uint32(2246822519))) * MIX >> np.uint32(32 - FILTER_BITS)


def edit_distance_within(item: np.ndarray, text: np.ndarray) -> int:
    """The fewest changed, missing or extra words between the item and any stretch of the text."""
    reach = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, dtype=np.int64)
    for word in item:
        above = row + 1
        above[1:] = np.minimum(above[1:], row[:-1] + (text != word))
        row = np.minimum.accumulate(above - reach) + reach
    return int(row.min())


class Walks:
    """Random walks that turn edit distance into Hamming distance, with sampled positions as keys.

    A walk reads a window word by word; at each step it notes the word it is
    at, and a random bit of (step, word) says whether it moves on. After a
    changed, missing or extra word two walks soon run in step again, so
    windows that are a few edits apart note the same words at most steps.
    A key is the words noted at ``samples`` random steps.
    """

    def __init__(self, repeats: int, samples: int, seed: int = 7):
        self.repeats, self.samples, self.seed = repeats, samples, seed

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """One row of keys per repeat, one column per window."""
        count, size = windows.shape
        steps = 2 * size
        random = np.random.default_rng((self.seed, size))
        factors = random.integers(1, 1 << 32, (steps, self.repeats, 1), dtype=np.uint32) | np.uint32(1)
        sampled = random.permuted(np.tile(np.arange(steps), (self.repeats, 1)), axis=1)[:, :self.samples]
        flat = np.hstack([windows, np.zeros((count, 1), dtype=np.uint32)]).ravel()
        first = np.arange(count) * (size + 1)
        at = np.tile(first, (self.repeats, 1))
        key = np.zeros((self.repeats, count), dtype=np.uint64)
        for step in range(steps):
            noted = flat[at]
            rows = np.flatnonzero((sampled == step).any(axis=1))
            mixed = (key[rows] ^ noted[rows]) * np.uint64(0x9E3779B97F4A7C15)
            key[rows] = mixed ^ (mixed >> np.uint64(29))
            at = np.minimum(at + ((noted * factors[step]) >> np.uint32(31)), first + size)
        return key


def repeats_for(recall: float, samples: int, agreement: float = 0.41) -> int:
    """Repeats that reach the recall when walks agree at this share of steps.

    At the largest distance allowed walks agree at about half their steps
    after changed words, but at fewer after missing ones, which shift all that
    follows; the default leaves room for those.
    """
    return math.ceil(math.log(1 - recall) / math.log(1 - agreement**samples))


class ItemIndex:
    """Evaluation items by the keys of their first words, for one block of items."""

    def __init__(self, items: list[tuple[int, np.ndarray]], max_edits: float, walks: Walks):
        self.items, self.max_edits, self.walks = items, max_edits, walks
        self.pairs = np.zeros(1 << FILTER_BITS, dtype=bool)
        by_size = defaultdict(list)
        for number, (_, words) in enumerate(items):
            self.pairs[pair_slots(words)] = True
            by_size[self.window_size(len(words))].append(number)
        self.sizes = {}
        for size, numbers in sorted(by_size.items()):
            windows = np.stack([items[n][1][:size] for n in numbers])
            longest = max(len(items[n][1]) for n in numbers)
            keys = walks.keys(windows)
            order = np.argsort(keys, axis=1, kind="stable")
            keys = np.take_along_axis(keys, order, axis=1), np.array(numbers)[order]
            # An edit changes at most two pairs of neighbours, so a window with fewer known pairs cannot match.
            self.sizes[size] = (max(1, size - 1 - 2 * int(max_edits * longest)), keys)

    @staticmethod
    def window_size(words: int) -> int:
        """The largest of the sizes 1, 2, 3, 4, 5, 7, 9, 12, 15 ... (steps of a quarter) up to the item's length."""
        size = 1
        while max(size + 1, size * 5 // 4) <= words:
            size = max(size + 1, size * 5 // 4)
        return size

    def leaks(self, texts: list[np.ndarray]) -> Iterator[tuple[int, int, int, int]]:
        """(text, item, first word, edits) of every item found in the texts."""
        known = [self.pairs[pair_slots(words)] if len(words) > 1 else np.zeros(0, dtype=bool) for words in texts]
        for size, (needed, keys) in self.sizes.items():
            owners, starts, windows = [], [], []
            for number, (words, pairs) in enumerate(zip(texts, known, strict=True)):
                if size == 1:
                    first = np.arange(len(words))
                elif np.count_nonzero(pairs) < needed:
                    continue
                else:
                    total = np.concatenate([[0], np.cumsum(pairs), np.full(size, pairs.sum())])
                    first = np.flatnonzero(total[size - 1:size - 1 + len(words)] - total[:len(words)] >= needed)
                if len(first):
                    padded = np.concatenate([words, np.zeros(size, dtype=np.uint32)])
                    windows.append(np.lib.stride_tricks.sliding_window_view(padded, size)[first])
                    owners.append(np.full(len(first), number))
                    starts.append(first)
            if owners:
                yield from self._match(texts, np.concatenate(owners), np.concatenate(starts), np.concatenate(windows), keys)

    def _match(self, texts, owners, starts, windows, keys):
        tried: set[tuple[int, int, int]] = set()
        found: set[tuple[int, int]] = set()
        for own, item_keys, numbers in zip(self.walks.keys(windows), *keys, strict=True):
            low, high = np.searchsorted(item_keys, own, "left"), np.searchsorted(item_keys, own, "right")
            for window in np.flatnonzero(high > low):
                text, start = int(owners[window]), int(starts[window])
                for number in numbers[low[window]:high[window]].tolist():
                    item_id, item = self.items[number]
                    allowed = int(self.max_edits * len(item))
                    near = (text, number, start // (allowed + 1))
                    if (text, number) in found or near in tried:
                        continue
                    tried.add(near)
                    words = texts[text]
                    stretch = words[max(0, start - 2 * allowed - 1):start + len(item) + 2 * allowed + 1]
                    if np.count_nonzero(np.isin(item, stretch)) < len(item) - allowed:
                        continue  # each word that is not there takes an edit
                    exact = np.array_equal(words[start:start + len(item)], item)
                    edits = 0 if exact else edit_distance_within(item, stretch)
                    if edits <= allowed:
                        found.add((text, number))
                        yield text, item_id, start, edits


def find_leaks(docs: DataFrame, items: DataFrame, max_edits: float = 0.2, recall: float = 0.95,
               samples: int = 3, block_words: int = 500_000) -> DataFrame:
    """One row per document and evaluation item whose passage it holds.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns
    are ignored. An item is found when a stretch of the document's words
    (case and punctuation aside) differs from it by at most ``max_edits`` of
    its length in changed, missing or extra words. first_word is where the
    matching window begins, edits the exact distance.

    Candidates come from windows of each item's size at every word of the
    whole text: windows that have too few of the items' word pairs cannot
    match and are left out; the rest are keyed by random walks, repeated
    until the largest distance allowed is caught with the given ``recall``
    (exact passages always are).

    Null and empty texts have no passages; items without words are never
    found; repeated rows are reported each. Items are taken in blocks of
    about ``block_words`` words, each a pass over the documents, so any
    number of items fits into memory.
    """
    spark = docs.sparkSession
    narrow = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).filter("text is not null")
    items = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).filter("text is not null")
    words = items.agg(F.sum(F.size(F.split("text", r"\s+")))).first()[0] or 0
    blocks = words // block_words + 1
    walks = Walks(repeats_for(recall, samples), samples)
    hashes = WordHashes()
    leaks = None
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        own = [(item_id, found) for item_id, text in rows if len(found := hashes.of(text))]
        index = spark.sparkContext.broadcast(ItemIndex(own, max_edits, walks))

        def scan(frames: Iterator[pd.DataFrame], index=index) -> Iterator[pd.DataFrame]:
            hashes = WordHashes()
            for frame in frames:
                doc_ids = frame["doc_id"].tolist()
                for start in range(0, len(frame), 500):
                    texts = [hashes.of(text) for text in frame["text"].iloc[start:start + 500]]
                    found = [(doc_ids[start + t], *rest) for t, *rest in index.value.leaks(texts)]
                    if found:
                        out = pd.DataFrame(found, columns=["doc_id", "item_id", "first_word", "edits"])
                        yield out.astype({"doc_id": "Int64", "item_id": "Int64"})

        part = narrow.mapInPandas(scan, LEAK_SCHEMA)
        leaks = part if leaks is None else leaks.unionAll(part)
    return leaks


def without_leaks(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """``docs`` without the rows that hold a passage of an item, whatever their doc_id.

    Rows are told apart by ``row_key``, which is added for the search if ``docs`` lacks it.
    """
    keyed = with_row_keys(docs)
    leaks = find_leaks(keyed.select(F.col(ROW_KEY).alias("doc_id"), "text"), items, **options)
    leaked = staged(leaks.select(F.col("doc_id").alias(ROW_KEY)).distinct(), "leaked")
    return keyed.join(leaked, ROW_KEY, "left_anti").select(docs.columns)
