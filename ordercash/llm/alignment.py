"""How two tokenizers cut the same texts: aligned groups and how often their tokens meet.

One tokenizer is a byte-level BPE file of the ``tokenizers`` library (A), the
other a ``sentencepiece`` model with byte fallback (B). Both start a new token
at a space after a word, so a text is aligned word by word and every distinct
word only once per worker.

Most tokens of A have a token of B with the same bytes. An array from A's ids
to those of B recognises such pairs, and a vector as long as A's vocabulary
counts them. Only other pairs are shuffled, once per block of texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain, islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from zstandard import ZstdCompressor, ZstdDecompressor

from ordercash.llm.tokens import Numbers, sums
from ordercash.session import staged

# White space after a space, or a space at either end: there tokens may reach across words.
RUNS = re.compile(r" \s|^ | $")
# How A's texts are cut before its merges apply.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PAIR_BITS = 16  # a link is A's id shifted by this, plus B's id

BLOCK_SCHEMA = ("block long, doc_id array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, "
                "n_links array<long>, groups_sha256 array<string>, words binary, n_words binary, word_links binary, "
                "links binary, pairs array<long>, pair_counts array<long>, same array<int>, same_counts array<long>")
DOCUMENT_SCHEMA = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
                   "groups_sha256 string")


def byte_values() -> dict[str, int]:
    """The byte behind each character of a byte-level BPE vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes, in
    order, are the characters from U+0100 on.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


def split_words(text: str) -> list[str]:
    """The text cut at single spaces, which are left out, except where white space meets a space."""
    words = text.split(" ")
    if RUNS.search(text) is None:
        return words
    out = [words[0]]
    for word in words[1:]:
        before = out[-1][-1:]
        if before in ("", " ") or not word or (before.isspace() and word[0].isspace()):
            out[-1] += " " + word
        else:
            out.append(word)
    return out


class WordAligner:
    """Aligned groups and links of words, each worked out once.

    ``number`` numbers words, and ``learn`` aligns those that are
    new. ``groups`` has the written groups of each word, or ``None`` for a word
    whose tokens do not give back its bytes (B changes some characters);
    ``sizes`` has its tokens of A, tokens of B, groups and links, and ``links``
    the links of all words one after the other.
    """

    def __init__(self, a_path: str, b_path: str):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        vocabulary = Tokenizer.from_file(a_path).get_vocab()
        value = byte_values()
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.a_bytes[i] = bytes(value[c] for c in token) if all(c in value for c in token) else token.encode()
        # Ids of such a vocabulary are in the order of its merges, which is all that this faster encoder needs.
        merged = {self.a_bytes[i]: i for token, i in vocabulary.items() if not token.startswith("<|")}
        self.a = Encoding("a", pat_str=SPLIT, mergeable_ranks=merged, special_tokens={})

        self.b = SentencePieceProcessor(model_file=b_path)
        pieces = range(self.b.get_piece_size())
        self.b_bytes = [bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i)
                        else self.b.id_to_piece(i).replace("▁", " ").encode() for i in pieces]
        ids = {self.b_bytes[i]: i for i in reversed(pieces) if not self.b.is_control(i) and not self.b.is_unknown(i)}
        self.same = np.array([ids.get(x, -1) for x in self.a_bytes], dtype=np.int64)
        self.a_length, self.b_length = (np.array([len(x) for x in tokens]) for tokens in (self.a_bytes, self.b_bytes))
        # Each id as written when a further id of the group follows, and when it is the last of its side.
        self.a_text, self.b_text = ([[f"{i}{mark}".encode() for i in range(len(tokens))] for mark in (",", last)]
                                    for tokens, last in ((self.a_bytes, "|"), (self.b_bytes, ";")))
        self.forget()

    def forget(self) -> None:
        self.number = Numbers()
        self.groups: list[bytes | None] = []
        self.sizes = np.empty((0, 4), dtype=np.int64)
        self.links = np.empty(0, dtype=np.int64)

    def learn(self) -> None:
        """Align the words numbered since the last call."""
        sizes, links, done = [self.sizes], [self.links], len(self.groups)
        while done < len(self.number):
            new = list(islice(self.number, done, done + 50_000))
            done += len(new)
            in_a: list[list[int]] = []
            for start in range(0, len(new), 1000):
                in_a.extend(self._together(new[start:start + 1000]))
            more = self._align(new, list(chain.from_iterable(in_a)), self.b.encode(new, num_threads=1))
            sizes.append(more[0])
            links.append(more[1])
        self.sizes, self.links = np.concatenate(sizes), np.concatenate(links)

    def _together(self, words: list[str]) -> list[list[int]]:
        """A's ids of the words, encoded as one text if no white space meets a space in it."""
        text = " " + " ".join(words)
        if RUNS.search(text[1:]) is None:
            return [self.a.encode_ordinary(text)]
        return [self.a.encode_ordinary(" " + word) for word in words]

    def _align(self, words: list[str], a: list[int], in_b: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
        """Sizes and links of words whose ids of A follow each other; compares byte offsets of all at once."""
        texts = [(" " + word).encode() for word in words]
        ends = np.cumsum([len(t) for t in texts])
        a_ids, b_ids = np.array(a, dtype=np.int64), np.fromiter(chain.from_iterable(in_b), dtype=np.int64)
        n_a = np.diff(np.searchsorted(np.cumsum(self.a_length[a_ids]), ends) + 1, prepend=0)
        n_b = np.array([len(b) for b in in_b])
        good = np.array([b"".join(map(self.b_bytes.__getitem__, b)) == t for b, t in zip(in_b, texts, strict=True)])

        # Without the words that B changes, both lists of tokens cover the same bytes.
        a_ids, b_ids = a_ids[np.repeat(good, n_a)], b_ids[np.repeat(good, n_b)]
        n_a, n_b = np.where(good, n_a, 0), np.where(good, n_b, 0)
        end_a, end_b = np.cumsum(self.a_length[a_ids]), np.cumsum(self.b_length[b_ids])
        first = np.searchsorted(end_b, end_a - self.a_length[a_ids], side="right")
        met = np.searchsorted(end_b, end_a) - first + 1  # tokens of B that each token of A overlaps
        b_at = np.arange(met.sum()) - np.repeat(np.cumsum(met) - met, met) + np.repeat(first, met)
        links = np.repeat(a_ids, met) << PAIR_BITS | b_ids[b_at]

        last_a, last_b = np.isin(end_a, end_b, assume_unique=True), np.isin(end_b, end_a, assume_unique=True)
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        upto_a, upto_b = np.append(0, np.flatnonzero(last_a) + 1), np.append(0, np.flatnonzero(last_b) + 1)
        written = np.empty(len(a_ids) + len(b_ids), dtype=object)
        for at, ids, last, text in ((np.arange(len(a_ids)) + upto_b[group_a], a_ids, last_a, self.a_text),
                                    (np.arange(len(b_ids)) + upto_a[group_b + 1], b_ids, last_b, self.b_text)):
            written[at] = [text[end][i] for i, end in zip(ids.tolist(), last.tolist(), strict=True)]
        written, end = written.tolist(), 0
        for ok, n in zip(good.tolist(), (n_a + n_b).tolist(), strict=True):
            start, end = end, end + n
            self.groups.append(b"".join(written[start:end]) if ok else None)
        return np.stack([n_a, n_b, sums(last_a, n_a), sums(met, n_a)], axis=1), links


@lru_cache(maxsize=1)
def aligner(a_path: str, b_path: str) -> WordAligner:
    """The aligner of this Python worker; later tasks of the worker find it warm."""
    return WordAligner(a_path, b_path)


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers below 2**31, compressed: these columns are most of a block, and Spark only passes them on."""
    return ZstdCompressor(level=1).compress(values.astype("<i4").tobytes())


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(ZstdDecompressor().decompress(data), dtype="<i4")


def _block(number: int, doc_ids: list, words: list[np.ndarray], known: WordAligner) -> dict:
    """The row for a block: its documents as numbers of words, and the links of each word."""
    n_words = np.array([len(w) for w in words], dtype=np.int64)
    used, at = np.unique(np.concatenate([*words, np.empty(0, np.int32)]), return_inverse=True)
    groups = [known.groups[i] for i in used.tolist()]
    sizes = known.sizes[used]
    word_links = sizes[:, 3]

    good = sums(np.array([g is None for g in groups], dtype=np.int64)[at], n_words) == 0
    keep = np.repeat(good, n_words)
    at, n_words = at[keep], np.where(good, n_words, 0)
    digests, end = [], 0
    for n in n_words.tolist():
        start, end = end, end + n
        digests.append(sha256(b"".join([groups[i] for i in at[start:end].tolist()])[:-1]).hexdigest() if n else "")

    # Each link of a word with how often the word occurs: same-bytes pairs into the vector, others into a list.
    starts = (np.cumsum(known.sizes[:, 3]) - known.sizes[:, 3])[used]
    flat = known.links[np.arange(word_links.sum()) + np.repeat(starts - np.cumsum(word_links) + word_links, word_links)]
    times = np.repeat(np.bincount(at, minlength=len(used)), word_links)
    a = flat >> PAIR_BITS
    regular = known.same[a] == (flat & ((1 << PAIR_BITS) - 1))
    vector = np.zeros(len(known.same), dtype=np.int64)
    np.add.at(vector, a[regular], times[regular])
    pairs, pair_at = np.unique(flat[~regular], return_inverse=True)
    pair_counts = np.zeros(len(pairs), dtype=np.int64)
    np.add.at(pair_counts, pair_at, times[~regular])
    place = a.copy()
    place[~regular] = len(vector) + pair_at
    same = np.flatnonzero(vector)
    return {"block": number, "doc_id": doc_ids, "n_a": sums(sizes[at, 0], n_words), "n_b": sums(sizes[at, 1], n_words),
            "n_groups": sums(sizes[at, 2], n_words), "n_links": sums(word_links[at], n_words), "groups_sha256": digests,
            "words": _packed(at), "n_words": _packed(n_words), "word_links": _packed(word_links), "links": _packed(place), "pairs": pairs, "pair_counts": pair_counts,
            "same": same.astype(np.int32), "same_counts": vector[same]}


def align_blocks(docs: DataFrame, a_path: str, b_path: str, block_chars: int = 1 << 21,
                 kept_words: int = 150_000) -> DataFrame:
    """Documents aligned in blocks of about ``block_chars`` characters, one row per block."""

    schema = to_arrow_schema(StructType.fromDDL(BLOCK_SCHEMA))

    def run(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = aligner(a_path, b_path)
        number = TaskContext.get().partitionId() << 32
        doc_ids: list[int | None] = []
        words: list[np.ndarray] = []
        held = 0

        def close() -> pa.RecordBatch:
            nonlocal number, doc_ids, words, held
            known.learn()
            row = _block(number, doc_ids, words, known)
            number, doc_ids, words, held = number + 1, [], [], 0
            if len(known.number) > kept_words:
                known.forget()
            return pa.record_batch([pa.array([row[f.name]], type=f.type) for f in schema], schema=schema)

        for frame in frames:
            for part in (frame.slice(i, 100) for i in range(0, frame.num_rows, 100)):
                for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist(), strict=True):
                    doc_ids.append(doc_id)
                    words.append(known.number.of(split_words(text)) if text else np.empty(0, np.int32))
                    held += len(text or "") + 64
                    if held >= block_chars:
                        yield close()
        if doc_ids:
            yield close()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, BLOCK_SCHEMA)


def align_tokenizers(docs: DataFrame, a_path: str, b_path: str, block_chars: int = 1 << 21) -> DataFrame:
    """How each document's tokens of A and B line up, with corpus-wide counts of the linked ids.

    ``docs`` has doc_id and text; other columns are ignored. A is given the
    text after a space and B adds that space itself. Places where tokens of
    both end cut a document into groups; tokens whose bytes overlap are
    linked. Returns per document n_a and n_b (tokens), n_groups, n_links,
    count_sum (for every link, how often its two ids are linked in all
    documents), n_best (links whose count is the highest of their B id) and
    the SHA-256 of the groups' ids.

    Null and empty texts, and texts that B's normalisation changes, have no
    tokens: zeros and an empty string. Repeated rows count each on their own;
    null doc_ids are kept; no rows give no rows.

    The aligned blocks are written once to the shared folder. What reaches
    Spark's driver is bounded by the vocabularies: one count per id.
    """
    blocks = staged(align_blocks(docs, a_path, b_path, block_chars), "aligned")
    known = aligner(a_path, b_path)
    same, n_b = known.same, len(known.b_bytes)

    regular = blocks.select(F.explode(F.arrays_zip("same", "same_counts")).alias("s")) \
        .groupBy("s.same").agg(F.sum("s.same_counts")).collect()
    counts = np.zeros(len(same), dtype=np.int64)
    for i, n in regular:
        counts[i] = n
    pairs = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "pair_counts")).alias("at", "p")) \
        .select("block", "at", F.col("p.pairs").alias("pair"), F.col("p.pair_counts").alias("n"))
    totals = staged(pairs.groupBy("pair").agg(F.sum("n").alias("total")), "pairs")
    best = np.zeros(n_b, dtype=np.int64)
    np.maximum.at(best, same[counts > 0], counts[counts > 0])
    for i, n in totals.groupBy(F.col("pair").bitwiseAND((1 << PAIR_BITS) - 1)).agg(F.max("total")).collect():
        best[i] = max(best[i], n)

    # Every block has each pair once, so no pair has more rows here than there are blocks.
    looked_up = pairs.join(totals, "pair").groupBy("block").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("at", "total"))), lambda x: x["total"]).alias("totals"))
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    ready = blocks.select("block", *columns, "words", "n_words", "word_links", "links", "pairs").join(looked_up, "block", "left")

    def finish(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.to_dict("records"):
                total = counts if row["totals"] is None else np.concatenate([counts, row["totals"]])
                b_ids = np.concatenate([same, row["pairs"] & ((1 << PAIR_BITS) - 1)])
                links, per_word, words, n_words = (_unpacked(row[c]) for c in ("links", "word_links", "words", "n_words"))
                count, is_best = total[links], total[links] == best[b_ids[links]]
                out = pd.DataFrame({name: row[name] for name in columns if name != "doc_id"})
                out["doc_id"] = pd.array([None if pd.isna(i) else int(i) for i in row["doc_id"]], dtype="Int64")
                out["count_sum"] = sums(sums(count, per_word)[words], n_words)
                out["n_best"] = sums(sums(is_best, per_word)[words], n_words)
                yield out[[c.split()[0] for c in DOCUMENT_SCHEMA.split(", ")]]

    return ready.mapInPandas(finish, DOCUMENT_SCHEMA)
