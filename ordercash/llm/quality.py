"""Text quality from raw bytes, by a small convolutional network."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from ordercash.llm.labelled import labelled_texts

CHUNK, STEP = 512, 448  # bytes; neighbouring chunks overlap by more than a filter
PAD = 256  # what stands after the end of a text


def chunks_of(text: str | None) -> np.ndarray:
    """The whole text as rows of ``CHUNK`` bytes that overlap; the last row is padded."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), dtype=np.uint8)
    count = max(1, -(-(len(data) - (CHUNK - STEP)) // STEP))
    padded = np.full((count - 1) * STEP + CHUNK, PAD, dtype=np.int16)
    padded[:len(data)] = data
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[::STEP]


class ByteNet:
    """Filters over bytes, the maximum of each over a chunk, a hidden layer, the mean over chunks.

    A filter adds up one learned number per place and byte value. Training
    takes each chunk with the label of its document, weighted so that long
    and short documents count alike.
    """

    def __init__(self, filters: int = 16, width: int = 6, hidden: int = 16, seed: int = 1):
        random = np.random.default_rng(seed)
        self.width = width
        self.params = [random.normal(0, 0.3, (width, PAD + 1, filters)), np.zeros(filters),
                       random.normal(0, filters**-0.5, (filters, hidden)), np.zeros(hidden),
                       random.normal(0, hidden**-0.5, hidden), np.zeros(1)]
        self.params = [p.astype(np.float32) for p in self.params]

    def _pooled(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The maximum of every filter over each chunk, and where it is."""
        table = self.params[0]
        reach = chunks.shape[1] - self.width + 1
        sums = table[0][chunks[:, :reach]]
        for place in range(1, self.width):
            sums += table[place][chunks[:, place:place + reach]]
        return sums.max(axis=1), sums

    def logits(self, chunks: np.ndarray) -> np.ndarray:
        _, bias, w1, b1, w2, b2 = self.params
        out = [np.maximum(np.tanh(self._pooled(part)[0] + bias) @ w1 + b1, 0) @ w2 + b2
               for part in np.array_split(chunks, len(chunks) // 32 + 1)]
        return np.concatenate(out)

    def score(self, text: str | None) -> float:
        """The probability of label 1 for a whole text."""
        return float(1 / (1 + np.exp(-np.clip(self.logits(chunks_of(text)).mean(), -30, 30))))

    def fit(self, texts: list[str | None], labels: np.ndarray, passes: int = 6, batch: int = 32, rate: float = 0.01,
            least_steps: int = 1500) -> ByteNet:
        rows = [chunks_of(text) for text in texts]
        chunks = np.concatenate(rows)
        owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        weight = 1 / np.array([len(r) for r in rows])[owner]
        random = np.random.default_rng(0)
        mean, square = [np.zeros_like(p) for p in self.params], [np.zeros_like(p) for p in self.params]
        steps = max(least_steps, passes * len(rows) // batch)
        for step in range(1, steps + 1):
            # Each draw takes documents alike, then one of their chunks.
            picked = random.choice(len(chunks), batch, p=weight / len(rows))
            gradients = self._gradients(chunks[picked], labels[owner[picked]])
            slow = rate * min(1, 3 * (1 - step / (steps + 1)))
            for p, g, m, v in zip(self.params, gradients, mean, square, strict=True):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= slow * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
        return self

    def _gradients(self, chunks: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        table, bias, w1, b1, w2, b2 = self.params
        top, sums = self._pooled(chunks)
        where = sums.argmax(axis=1)
        pooled = np.tanh(top + bias)
        raw = pooled @ w1 + b1
        hidden = np.maximum(raw, 0)
        d_logit = (1 / (1 + np.exp(-(hidden @ w2 + b2))) - labels).astype(np.float32) / len(labels)
        d_hidden = np.outer(d_logit, w2) * (raw > 0)
        d_top = (d_hidden @ w1.T) * (1 - pooled**2)
        d_table = np.zeros_like(table)
        column = np.arange(table.shape[2])[None, :]
        row = np.arange(len(chunks))[:, None]
        for place in range(self.width):
            np.add.at(d_table[place], (chunks[row, where + place], column), d_top)
        return [d_table, d_top.sum(0), pooled.T @ d_hidden, d_hidden.sum(0), hidden.T @ d_logit, d_logit.sum(keepdims=True)]


def held_out(doc_id: Column) -> Column:
    """Every fifth document by a checksum of its id, kept out of training."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def fit_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = 4000) -> ByteNet | None:
    """A network fitted on up to ``max_labelled`` labelled texts that are not held out; None if a label is missing.

    ``docs`` has doc_id and text, ``labels`` doc_id and quality (0 or 1).
    """
    rows = labelled_texts(docs, labels.filter(~held_out(F.col("doc_id"))), ["quality"], max_labelled)
    if rows["quality"].nunique() < 2:
        return None
    return ByteNet().fit(rows["text"].tolist(), rows["quality"].to_numpy())


def quality_score(text: Column, net: ByteNet | None) -> Column:
    """The probability that a text is good, from all of its bytes; without a network every text scores 1.

    A null text counts as empty; an empty one is scored as a chunk of padding.
    """
    if net is None:
        return F.lit(1.0)
    return F.pandas_udf(lambda texts: texts.map(net.score, na_action=None).astype("float64"), "double")(text.cast("string"))
