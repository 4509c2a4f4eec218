"""Quality score of texts from an additive model with pairwise interactions.

Every feature has a table of values by bin.  Tables are learnt by cyclic
boosting: each pass gives every feature in turn a small tree on what the model
still gets wrong.  The pairs of features that explain most of the rest get
tables of their own.  A score is the sum of the values of a text's bins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagekit.llm.common import labelled_sample, held_out, read_table, texts
from triagekit.llm.words import run_hashes, word_hashes

#: Labelled texts the model is fitted on, at most.
TRAINING_TEXTS = 20_000
ACCEPTED = 0.3
BINS, PAIR_BINS, PAIRS, PASSES, RATE = 32, 8, 6, 120, 0.1
FEATURES = ("words", "word_length", "symbols", "exclamations", "capitals", "digits", "letters",
            "distinct_words", "repeated_runs", "repeated_lines", "top_word", "longest_word")


def features(text: str) -> list[float]:
    data = text.encode()
    found = data.split()
    n = max(len(found), 1)
    kinds = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    visible = max(len(data) - int(kinds[[9, 10, 11, 12, 13, 32]].sum()), 1)
    upper, lower = int(kinds[65:91].sum()), int(kinds[97:123].sum()) + int(kinds[128:].sum())
    _, times = np.unique(word_hashes(found), return_counts=True)
    runs = run_hashes(word_hashes(found), 3)
    lines = [x for x in data.split(b"\n") if x.strip()]
    return [np.log1p(len(found)), visible / n, kinds[[35, 36, 37, 38, 42, 60, 62, 124]].sum() / n, kinds[33] / n,
            upper / visible, kinds[48:58].sum() / visible, (upper + lower) / visible, len(times) / n,
            1 - len(np.unique(runs)) / max(len(runs), 1), 1 - len(set(lines)) / max(len(lines), 1),
            times.max(initial=0) / n, max(map(len, found), default=0)]


def small_tree(slope: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """A value per bin from a tree that cuts the ordered bins ``depth`` times over."""
    total, mass = slope.sum(), weight.sum()
    if depth and len(slope) > 1:
        s, w = np.cumsum(slope)[:-1], np.cumsum(weight)[:-1]
        gain = s ** 2 / (w + 1) + (total - s) ** 2 / (mass - w + 1)
        k = int(gain.argmax()) + 1
        if gain[k - 1] > total ** 2 / (mass + 1) + 1e-9:
            return np.concatenate((small_tree(slope[:k], weight[:k], depth - 1),
                                   small_tree(slope[k:], weight[k:], depth - 1)))
    return np.full(len(slope), total / (mass + 1))


@dataclass
class AdditiveModel:
    """Lookup tables per feature and per pair of features."""

    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)
    base: float = 0.0

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, k], "right") for k, e in enumerate(self.edges)], 1)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for rows of features."""
        total = np.full(len(x), self.base)
        if self.edges:
            at = self.bins(x)
            for k, table in enumerate(self.tables):
                total += table[at[:, k]]
            for (i, j), table in self.pairs.items():
                total += table[at[:, i] * PAIR_BINS // BINS, at[:, j] * PAIR_BINS // BINS]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray) -> AdditiveModel:
    """The model for features ``x`` and labels ``y``; a constant if only one label occurs."""
    share = (y.sum() + 1) / (len(y) + 2)
    model = AdditiveModel(base=float(np.log(share / (1 - share))))
    if len(np.unique(y)) < 2:
        return model
    model.edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in x.T]
    model.tables = [np.zeros(BINS) for _ in x.T]
    at = model.bins(x)
    coarse = at * PAIR_BINS // BINS
    total = np.full(len(y), model.base)

    def rest() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(PASSES):
        for k, table in enumerate(model.tables):
            slope, weight = rest()
            step = RATE * small_tree(np.bincount(at[:, k], slope, BINS), np.bincount(at[:, k], weight, BINS))
            table += step
            total += step[at[:, k]]

    def grid(i: int, j: int) -> tuple[np.ndarray, np.ndarray]:
        cell = coarse[:, i] * PAIR_BINS + coarse[:, j]
        return tuple(np.bincount(cell, v, PAIR_BINS ** 2).reshape(PAIR_BINS, -1) for v in rest())

    def gain(pair: tuple[int, int]) -> float:
        slope, weight = grid(*pair)
        return float((slope ** 2 / (weight + 1)).sum())

    for pair in sorted(combinations(range(x.shape[1]), 2), key=gain, reverse=True)[:PAIRS]:
        model.pairs[pair] = np.zeros((PAIR_BINS, PAIR_BINS))
    for _ in range(PASSES // 2):
        for (i, j), table in model.pairs.items():
            slope, weight = grid(i, j)
            side = small_tree(slope.sum(1), weight.sum(1), 1)  # a cut by one feature, then by the other
            step = np.empty_like(table)
            for value in np.unique(side):
                rows = side == value
                step[rows] = RATE * small_tree(slope[rows].sum(0), weight[rows].sum(0), 1)
            table += step
            total += step[coarse[:, i], coarse[:, j]]
    return model


def feature_rows(docs: DataFrame, extra: str = "") -> DataFrame:
    """``doc_id``, the column ``extra`` if given, and ``x``: the features of each text."""
    names = ["doc_id", *([extra] if extra else [])]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = pa.array([features(t) for t in batch["text"].to_pylist()], pa.list_(pa.float64()))
            yield pa.record_batch([*(batch[c] for c in names), x], names=[*names, "x"])

    return docs.mapInArrow(describe, ", ".join(f"{c} long" for c in names) + ", x array<double>")


def train(docs: DataFrame, labels: DataFrame, most: int = TRAINING_TEXTS) -> AdditiveModel:
    """Fit on at most ``most`` labelled texts (``labels``: ``doc_id, quality``), none of them held out."""
    rows = feature_rows(labelled_sample(docs, labels, "quality", most), "label").toArrow()
    if not rows.num_rows:
        return AdditiveModel()
    order = np.argsort(rows["doc_id"].to_numpy(), kind="stable")
    return fit(np.array(rows["x"].to_pylist())[order], rows["label"].to_numpy()[order].astype(float))


def score_documents(docs: DataFrame, model: AdditiveModel, accepted: float = ACCEPTED) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row; a null text counts as empty."""
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = np.array([features(t) for t in batch["text"].to_pylist()])
                yield pa.record_batch([batch["doc_id"], pa.array(model.score(x))], names=["doc_id", "score"])

    scored = texts(docs).mapInArrow(judge, "doc_id long, score double")
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= accepted).cast("int").alias("predicted"))


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document."""
    docs = read_table(spark, tables_dir, "documents")
    return score_documents(docs, train(docs, read_table(spark, tables_dir, "labels")))
