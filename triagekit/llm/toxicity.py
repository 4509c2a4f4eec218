"""Toxic texts, by a chain of linear models.

Labels say only whether a text is toxic, so the chain's categories are grades
of it: ``heavy`` and ``repeated`` are toxic texts with many telling words.  The
models come one after another, and each also sees the probabilities of the
earlier ones.  For training those come from models that did not see the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagekit.llm.common import held_out, labelled_sample, read_table, stored, texts

#: Labelled texts the chain is fitted on, at most.
TRAINING_TEXTS = 20_000
TERMS, FOLDS, THRESHOLD = 200, 3, 0.5
#: Telling words that make a toxic text heavy, or repeated.
GRADES = {"heavy": 6, "repeated": 2}
CATEGORIES = (*GRADES, "toxic")
WORD = re.compile(r"\w+")


def terms(text: str) -> Iterator[str]:
    """Lower-case words, and their first four and five letters marked with a star."""
    for word in WORD.findall(text.lower()):
        yield word
        yield word[:4] + "*"
        yield word[:5] + "*"


def count_terms(text: str, column: dict[str, int]) -> np.ndarray:
    """Logarithmic counts of the chosen terms."""
    counts = np.zeros(len(column))
    for word in WORD.findall(text.lower()):
        for term in (word, word[:4] + "*", word[:5] + "*"):
            if term in column:
                counts[column[term]] += 1
    return np.log1p(counts)


def logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 12) -> np.ndarray:
    """Weights of a logistic model, the intercept last."""
    x = np.column_stack((x, np.ones(len(x))))
    w = np.zeros(x.shape[1])
    keep = np.full(len(w), ridge)
    keep[-1] = 1e-3
    for _ in range(steps):
        p = probability(x[:, :-1], w)
        bend = (x * (p * (1 - p))[:, None]).T @ x + np.diag(keep)
        step = np.linalg.solve(bend, x.T @ (y - p) - keep * w)
        w += step
        if np.abs(step).max() < 1e-4:
            break
    return w


def probability(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ w[:-1] + w[-1], -30, 30)))


@dataclass
class Chain:
    """Linear models in order; each takes the term counts and all earlier probabilities."""

    column: dict[str, int]
    weights: list[np.ndarray]

    def predict(self, x: np.ndarray) -> np.ndarray:
        for w in self.weights:
            x = np.column_stack((x, probability(x, w)))
        return x[:, len(self.column):]


def fit_chain(x: np.ndarray, labels: np.ndarray, column: dict[str, int], folds: int = FOLDS) -> Chain:
    """One model per column of ``labels``, in order."""
    weights, fold = [], np.arange(len(x)) % folds
    for y in labels.T:
        weights.append(logistic(x, y))
        unseen = np.empty(len(x))
        for k in range(folds):
            unseen[fold == k] = probability(x[fold == k], logistic(x[fold != k], y[fold != k]))
        x = np.column_stack((x, unseen))
    return Chain(column, weights)


def telling_terms(sample: DataFrame, most: int = TERMS) -> DataFrame:
    """Terms by how much more often toxic texts hold them: ``term, toxic, clean``."""
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: dict[str, list[int]] = {}
            for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist()):
                for term in set(terms(text)):
                    counts.setdefault(term, [0, 0])[label] += 1
            clean, toxic = zip(*counts.values()) if counts else ((), ())
            yield pa.record_batch([pa.array(list(counts), pa.string()), pa.array(toxic, pa.int64()),
                                   pa.array(clean, pa.int64())], names=["term", "toxic", "clean"])

    found = (sample.mapInArrow(spread, "term string, toxic long, clean long").groupBy("term")
             .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where("toxic >= 5"))
    share = F.col("toxic") / (F.col("clean") + 1)
    return found.orderBy(F.desc(F.col("toxic") * F.log1p(share)), "term").limit(most)


def train(docs: DataFrame, labels: DataFrame, most: int = TRAINING_TEXTS) -> Chain:
    """Fit on at most ``most`` labelled texts (``labels``: ``doc_id, toxic``), none of them held out."""
    sample = stored(labelled_sample(docs, labels, "toxic", most))
    chosen = telling_terms(sample).collect()
    column = {r["term"]: k for k, r in enumerate(chosen)}
    sure = np.array([r["toxic"] >= 20 * r["clean"] and not r["term"].endswith("*") or
                     r["clean"] == 0 and len(r["term"]) == 5 for r in chosen], bool)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = [count_terms(t, column).astype(np.float32).tobytes() for t in batch["text"].to_pylist()]
            yield pa.record_batch([batch["doc_id"], batch["label"], pa.array(x, pa.binary())],
                                  names=["doc_id", "label", "x"])

    rows = sample.mapInArrow(count, "doc_id long, label long, x binary").toArrow().sort_by("doc_id")
    toxic = rows["label"].to_numpy()
    if not len(column) or len(np.unique(toxic)) < 2:
        return Chain({}, [np.array([-10.0])] + [np.array([0.0] * k + [-10.0]) for k in range(1, len(CATEGORIES))])
    x = np.frombuffer(b"".join(rows["x"].to_pylist()), np.float32).reshape(-1, len(column)).astype(float)
    hits = np.expm1(x[:, sure]).sum(1)
    grades = [toxic * (hits >= n) for n in GRADES.values()]
    return fit_chain(x, np.column_stack((*grades, toxic)).astype(float), column)


def toxic_probabilities(docs: DataFrame, chain: Chain, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, a probability per category and ``toxic`` for every row; null texts count as empty."""
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = chain.predict(np.array([count_terms(t, chain.column) for t in batch["text"].to_pylist()]))
                yield pa.record_batch([batch["doc_id"], *(pa.array(c) for c in found.T.copy())],
                                      names=["doc_id", *columns])

    columns = [f"p_{c}" for c in CATEGORIES]
    scored = texts(docs).mapInArrow(judge, "doc_id long, " + ", ".join(f"{c} double" for c in columns))
    return scored.withColumn("toxic", F.col("p_toxic") >= threshold)


def without_toxic(docs: DataFrame, chain: Chain, threshold: float = THRESHOLD) -> DataFrame:
    """Rows of ``docs`` whose text is not toxic, in one pass over the table."""
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = chain.predict(np.array([count_terms(t or "", chain.column)
                                                for t in batch["text"].to_pylist()]))
                yield batch.filter(pa.array(found[:, -1] < threshold))

    return docs.mapInArrow(clean, schema)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, and whether its label was held out of training."""
    docs = read_table(spark, tables_dir, "documents")
    chain = train(docs, read_table(spark, tables_dir, "labels"))
    return toxic_probabilities(docs, chain).withColumn("held_out", held_out("doc_id"))
