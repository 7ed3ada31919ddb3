"""Toxicity categories predicted one after the other by a chain of linear classifiers."""

from __future__ import annotations

import re
import zlib
from collections.abc import Sequence
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from ordercash.llm.labelled import labelled_texts

BUCKETS = 1 << 20
NONE: list[int] = []  # shared by the many words without a known feature
SIGNS = re.compile(r"^\W+|\W+$")


def word_features(token: str) -> list[int]:
    """Hashes of the word in a token without the signs around it, of its beginning, and of the token's end."""
    word = SIGNS.sub("", token)
    parts = {word, word[:5] + "-", "-" + token[-2:]}
    return [zlib.crc32(p.encode("utf-8", "surrogatepass")) % BUCKETS for p in parts]


def words_of(text: str | None) -> set[str]:
    return set((text or "").lower().split())


class LinearModel:
    """Logistic regression on the features that tell the two labels apart best, plus given columns."""

    def __init__(self, features: int = 600, penalty: float = 1e-4, steps: int = 300):
        self.features, self.penalty, self.steps = features, penalty, steps

    def fit(self, rows: list[np.ndarray], extra: np.ndarray, labels: np.ndarray) -> LinearModel:
        share = [np.bincount(np.concatenate([r for r, y in zip(rows, labels, strict=True) if y == label] or [np.zeros(0, int)]),
                             minlength=BUCKETS) / max(1, (labels == label).sum()) for label in (0, 1)]
        # How far apart the shares of documents with the feature are, in units of their spread.
        apart = np.abs(share[1] - share[0]) / np.sqrt(share[0] + share[1] + 4 / len(rows))
        self.chosen = np.sort(np.argsort(-apart, kind="stable")[:self.features])
        x = np.hstack([self._matrix(rows), extra, np.ones((len(rows), 1))]).astype(np.float32)
        weights, ahead = np.zeros(x.shape[1], np.float32), np.zeros(x.shape[1], np.float32)
        balance = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean())).astype(np.float32)
        rate = 4 * len(x) / self._largest_eigenvalue(x * np.sqrt(balance)[:, None])
        for step in range(self.steps):
            slope = x.T @ (balance * (1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30))) - labels)) / len(x)
            slope[:-1] += self.penalty * ahead[:-1]
            before, weights = weights, ahead - rate * slope
            ahead = weights + step / (step + 3) * (weights - before)
        self.weights, self.extra = weights[:len(self.chosen)], weights[len(self.chosen):]
        return self

    @staticmethod
    def _largest_eigenvalue(x: np.ndarray) -> float:
        """Of x'x, by power iteration, with some room above."""
        along = np.ones(x.shape[1], dtype=np.float32)
        for _ in range(20):
            along = x.T @ (x @ (along / np.linalg.norm(along)))
        return 1.1 * float(np.linalg.norm(along))

    def _matrix(self, rows: list[np.ndarray]) -> np.ndarray:
        out = np.zeros((len(rows), len(self.chosen)), dtype=np.float32)
        for i, row in enumerate(rows):
            at = np.searchsorted(self.chosen, row)
            at[at == len(self.chosen)] = 0
            out[i, at[self.chosen[at] == row]] = 1
        return out

    def probabilities(self, rows: list[np.ndarray], extra: np.ndarray) -> np.ndarray:
        logit = self._matrix(rows) @ self.weights + extra @ self.extra[:-1] + self.extra[-1]
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


class ToxicityChain:
    """One linear model per category; each also sees the probabilities of the categories before it.

    Later models are trained with out-of-fold predictions of the earlier
    ones, so what they see in training is as uncertain as what they will see
    in use.
    """

    def __init__(self, categories: Sequence[str], folds: int = 3):
        self.categories, self.folds = list(categories), folds
        self.cache: dict[str, list[int]] = {}

    def fit(self, texts: Sequence[str | None], labels: np.ndarray) -> ToxicityChain:
        """``labels`` has one column (0 or 1) per category. A category with one label only is constant."""
        rows = [np.unique(np.array([f for w in words_of(t) for f in word_features(w)], dtype=np.int64)) for t in texts]
        fold = np.arange(len(rows)) % self.folds
        before = np.zeros((len(rows), 0))
        self.models: list[LinearModel | float] = []
        for column in range(len(self.categories)):
            y = labels[:, column]
            self.models.append(self._fit(rows, before, y))
            unseen = np.zeros(len(rows))
            for k in range(self.folds) if column + 1 < len(self.categories) else ():
                inside, outside = np.flatnonzero(fold != k), np.flatnonzero(fold == k)
                model = self._fit([rows[i] for i in inside], before[inside], y[inside])
                unseen[outside] = self._apply(model, [rows[i] for i in outside], before[outside])
            before = np.hstack([before, unseen[:, None]])
        self.known = np.unique(np.concatenate([m.chosen for m in self.models if isinstance(m, LinearModel)] or [np.zeros(0, int)]))
        self.is_known = np.zeros(BUCKETS, dtype=bool)
        self.is_known[self.known] = True
        return self

    @staticmethod
    def _fit(rows, extra, y) -> LinearModel | float:
        return LinearModel().fit(rows, extra, y) if len(np.unique(y)) == 2 else float(y[0]) if len(y) else 0.0

    @staticmethod
    def _apply(model, rows, extra) -> np.ndarray:
        return model.probabilities(rows, extra) if isinstance(model, LinearModel) else np.full(len(rows), model)

    def _features(self, word: str) -> list[int]:
        found = self.cache.get(word)
        if found is None:
            if len(self.cache) > 200_000:
                self.cache.clear()
            found = self.cache[word] = [f for f in word_features(word) if self.is_known[f]] or NONE
        return found

    def predict(self, texts: Sequence[str | None]) -> np.ndarray:
        """Probabilities, one row per text and one column per category, from all words of each text."""
        rows = [np.array(sorted(set(chain.from_iterable(map(self._features, words_of(t))))), dtype=np.int64) for t in texts]
        out = np.zeros((len(rows), 0))
        for model in self.models:
            out = np.hstack([out, self._apply(model, rows, out)[:, None]])
        return out


def fit_toxicity(docs: DataFrame, labels: DataFrame, categories: Sequence[str], max_labelled: int = 8000) -> ToxicityChain:
    """A chain fitted on up to ``max_labelled`` labelled texts.

    ``docs`` has doc_id and text, ``labels`` doc_id and one column (0 or 1)
    per category. Without labels every probability is 0.
    """
    rows = labelled_texts(docs, labels, list(categories), max_labelled)
    return ToxicityChain(categories).fit(rows["text"].tolist(), rows[list(categories)].to_numpy())


def toxicity(text: Column, model: ToxicityChain) -> Column:
    """A struct with the probability of each category; a null text counts as empty."""
    schema = ", ".join(f"{c} double" for c in model.categories)

    def predict(texts: pd.Series) -> pd.DataFrame:
        parts = [model.predict(texts.iloc[i:i + 256].tolist()) for i in range(0, len(texts), 256)]
        return pd.DataFrame(np.concatenate(parts) if parts else np.zeros((0, len(model.categories))), columns=model.categories)

    return F.pandas_udf(predict, schema)(text.cast("string"))
