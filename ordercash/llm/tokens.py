"""Token ids of whole texts, with every distinct piece of text encoded only once per worker."""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache
from itertools import chain, compress, islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Kinds of characters, by which chunks are cut where no tokenizer splitting on words joins both sides. Letters and signs are
# told apart only in Latin text, where no sign merges with the letter before it; \u0130 becomes two characters in lower case.
OTHER, LETTER, SIGN, APOSTROPHE, SPACE, BREAK = range(6)
KINDS = np.full(0x110000, OTHER, dtype=np.uint8)
KINDS[:0x300] = [LETTER if chr(c).isalnum() else SIGN for c in range(0x300)]
KINDS[0x130], KINDS[ord("'")] = OTHER, APOSTROPHE
KINDS[[c for c in range(0x3001) if chr(c).isspace() and not 0x1C <= c <= 0x1F]] = BREAK
KINDS[ord(" ")] = SPACE
# Whether there is a cut between two kinds. An apostrophe keeps the letters after it ('s, 'll), a space what follows it.
CUTS = np.zeros((6, 6), dtype=bool)
CUTS[LETTER, [SIGN, APOSTROPHE]] = CUTS[SIGN, LETTER] = CUTS[:SPACE, SPACE:] = CUTS[BREAK, :SPACE] = True
PLAIN_WORD = "^ ?[A-Za-zªµºÀ-ÖØ-öø-\u012f]+$"  # letters that stay one letter in lower case


def sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums over consecutive runs of ``counts`` values, some of which may be empty."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    ends = np.cumsum(counts, dtype=np.int64)
    return total[ends] - total[ends - counts]


def distinct(data: bytes, starts: np.ndarray) -> tuple[list[str], np.ndarray]:
    """The different strings among those that begin at ``starts`` in UTF-8 ``data``, and the number of each string."""
    offsets = np.append(starts, len(data)).astype(np.int64)
    found = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)]).dictionary_encode()
    return found.dictionary.to_numpy(zero_copy_only=False).tolist(), found.indices.to_numpy()


class Numbers(dict):
    """Numbers keys in the order in which they are first looked up."""

    def __missing__(self, key: str) -> int:
        number = self[key] = len(self)
        return number

    def of(self, keys: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, keys), dtype=np.int32, count=len(keys))

    def of_different(self, keys: list[str]) -> np.ndarray:
        """The same for keys that are all different, which is faster if many are new."""
        numbers = np.fromiter(map(self.get, keys, repeat(-1)), dtype=np.int32, count=len(keys))
        is_new = numbers < 0
        new = range(len(self), len(self) + int(is_new.sum()))
        numbers[is_new] = new
        self.update(zip(compress(keys, is_new.tolist()), new))
        return numbers


class Runs:
    """Numbered runs of values, kept one after the other. ``again`` marks those that later calls asked for as well."""

    def __init__(self) -> None:
        self.again = np.empty(0, dtype=bool)
        self.values, self.counts, self.starts = np.empty(0, np.uint32), np.empty(0, np.int64), np.empty(0, np.int64)

    def __len__(self) -> int:
        return len(self.counts)

    def add(self, values: np.ndarray, counts: np.ndarray) -> None:
        self.starts = np.concatenate([self.starts, len(self.values) + np.cumsum(counts) - counts])
        self.values, self.counts = np.concatenate([self.values, values]), np.concatenate([self.counts, counts])
        self.again = np.concatenate([self.again, np.zeros(len(counts), dtype=bool)])

    def asked(self, numbers: np.ndarray) -> None:
        """Marks the runs among ``numbers`` that are here already."""
        self.again[numbers[numbers < len(self)]] = True

    def kept(self, numbers: np.ndarray) -> Runs:
        """Only these runs, numbered anew."""
        out = Runs()
        out.add(self.joined(numbers), self.counts[numbers])
        return out

    def joined(self, numbers: np.ndarray) -> np.ndarray:
        """The values of these runs, one run after the other."""
        counts = self.counts[numbers]
        return self.values[np.arange(counts.sum()) + np.repeat(self.starts[numbers] - np.cumsum(counts) + counts, counts)]


class TextEncoder:
    """Encodes texts with a ``tokenizers`` file, as ``encode(text, add_special_tokens=False)`` does.

    Word-splitting tokenizers never join text across a single space, so a
    text is cut before each space and the ids of every chunk are kept for
    the next text that has it. A chunk next to a run of white space is the
    exception; such texts are encoded whole. The strings of special tokens
    are ordinary text. Chunks not seen before are put together from pieces
    (words, runs of signs), so that only new pieces are left to encode.

    ``limit`` bounds how many pieces are kept from one call to the next, and
    half of it how many chunks; beyond that, those that came up only once are
    forgotten. Most are of that kind, so this saves memory at little cost.
    A call looks up each different chunk once, so long lists of texts are
    encoded faster than short ones.
    """

    def __init__(self, path: str, limit: int = 600_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.limit = limit
        # How the words of a text are told apart by their tokens: one starts with the space before it or follows a line break's
        # id or, where white space is dropped, ends with a word's last token.
        line, space = self._encode(["\n", " "])
        self.line = line[0] if len(line) == len(space) == 1 else None
        mark = self.tokenizer.id_to_token(space[0]) if self.line is not None else None
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab()
        self.is_first, self.is_last = np.zeros((2, max(vocabulary.values()) + 1), dtype=bool)
        self.is_first[[i for token, i in vocabulary.items() if mark and token.startswith(mark)]] = True
        self.is_last[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self.chunk, self.piece = Numbers(), Numbers()
        self.chunks, self.pieces = Runs(), Runs()
        self.alone = np.empty(0, dtype=bool)

    def _forget(self, chunks: bool = True, pieces: bool = True) -> None:
        """Keeps what came up again since the last time, or nothing if that is more than half of ``limit``."""
        if chunks:
            self.chunk, self.chunks, kept = self._again(self.chunk, self.chunks)
            self.alone = self.alone[kept]
        if pieces:
            self.piece, self.pieces, _ = self._again(self.piece, self.pieces)

    def _again(self, names: Numbers, runs: Runs) -> tuple[Numbers, Runs, np.ndarray]:
        kept = np.flatnonzero(runs.again)
        if len(kept) > self.limit // 2:
            kept = kept[:0]
        chosen = np.zeros(len(runs), dtype=bool)
        chosen[kept] = True
        return Numbers(zip(compress(names, chosen.tolist()), range(len(kept)))), runs.kept(kept), kept

    def encode(self, texts: Iterable[str | None]) -> list[np.ndarray]:
        """One uint32 array of ids per text; a null text counts as empty."""
        # Chunks are quickly put together again from their pieces, so fewer of them are kept.
        self._forget(len(self.chunk) > self.limit // 2, len(self.piece) > self.limit)
        encoded = [(text or "").encode() for text in texts]
        data, ends = b"".join(encoded), np.cumsum([len(t) for t in encoded], dtype=np.int64)
        is_start = np.frombuffer(data + b" ", dtype=np.uint8) == ord(" ")
        is_start[np.append(0, ends)] = True
        starts = np.flatnonzero(is_start[:-1])
        chunks, every = distinct(data, starts)
        numbers = self.chunk.of_different(chunks)
        self.chunks.asked(numbers)
        self._learn()
        every = numbers[every]
        n_chunks = np.diff(np.searchsorted(starts, ends), prepend=0)
        out = np.split(self.chunks.joined(every), np.cumsum(sums(self.chunks.counts[every], n_chunks)))[:-1]
        for i in np.flatnonzero(sums(~self.alone[every], n_chunks)):
            out[i] = np.array(self._encode([texts[i]])[0], dtype=np.uint32)
        return out

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self) -> None:
        """Ids of the chunks numbered since the last call, put together from those of their pieces."""
        new = list(islice(self.chunk, len(self.chunks), None))
        if not new:
            return
        text, ends = "".join(new), np.cumsum([len(c) for c in new])
        starts = np.append(0, ends[:-1])
        kinds = KINDS[np.frombuffer(text.encode("utf-32-le"), dtype="<u4")]
        after = np.append(kinds[1:], SPACE)
        after[ends - 1] = SPACE
        alone = (kinds[starts] != SPACE) | (after[starts] < SPACE)
        # Of several white space characters, the last one stands apart if something follows.
        is_start = np.append(True, CUTS[kinds[:-1], kinds[1:]] | ((kinds[:-1] >= SPACE) & (kinds[1:] >= SPACE) & (after[1:] < SPACE)))
        is_start[starts] = True
        data, cuts = text.encode(), np.flatnonzero(is_start)
        n_pieces = np.diff(np.searchsorted(cuts, ends), prepend=0)
        if len(data) > len(text):
            cuts = np.flatnonzero(np.frombuffer(data, dtype=np.int8) >= -64)[cuts]  # where these characters are in UTF-8
        names, every = distinct(data, cuts)
        numbers = self.piece.of_different(names)
        self.pieces.asked(numbers)
        unknown = list(islice(self.piece, len(self.pieces), None))
        self.pieces.add(*self._pieces(unknown))
        every = numbers[every]
        self.chunks.add(self.pieces.joined(every), sums(self.pieces.counts[every], n_pieces))
        self.alone = np.concatenate([self.alone, alone])

    def _pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of pieces with the count of each. Plain words are encoded as one text, which is faster than each alone."""
        is_word = pc.match_substring_regex(pa.array(pieces, pa.string()), PLAIN_WORD).to_numpy(zero_copy_only=False)
        words = [p for p, word in zip(pieces, is_word.tolist(), strict=True) if word]
        texts = ["\n".join(["", *words[i:i + 500]]).replace("\n ", " ") for i in range(0, len(words), 500)]
        ids = np.fromiter(chain.from_iterable(self._encode(texts)), dtype=np.uint32)
        if self.line is None:
            first = np.append(True, self.is_last[ids])[:-1]
        else:
            is_line = ids == self.line
            first = (self.is_first[ids] | np.append(False, is_line)[:-1])[~is_line]
            ids = ids[~is_line]
        if first.sum() != len(words):  # a tokenizer that cuts words otherwise
            is_word[:] = False
            ids, first = ids[:0], first[:0]
        counts = np.zeros(len(pieces), dtype=np.int64)
        counts[is_word] = np.diff(np.flatnonzero(first), append=len(ids))
        others = self._encode([p for p, word in zip(pieces, is_word.tolist(), strict=True) if not word])
        counts[~is_word] = [len(x) for x in others]
        out = np.empty(counts.sum(), dtype=np.uint32)
        of_word = np.repeat(is_word, counts)
        out[of_word], out[~of_word] = ids, np.fromiter(chain.from_iterable(others), dtype=np.uint32)
        return out, counts


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The encoder of this Python worker for ``path``; later tasks of the worker find it warm."""
    return TextEncoder(path)


def batches(texts: list, size: int = 1 << 22) -> Iterable[slice]:
    """Consecutive slices of about ``size`` characters, so that long texts do not pile up."""
    start = held = 0
    for i, text in enumerate(texts):
        held += len(text or "")
        if held >= size:
            yield slice(start, i + 1)
            start, held = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))
