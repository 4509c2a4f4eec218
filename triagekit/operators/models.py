"""Model training on MLlib: logistic GLM with inference, trees, forests, SVMs.

The design matrix is built with indicator expressions (one column per
non-baseline level, baseline = alphabetically first level) and assembled
into a vector; every fit runs distributed in MLlib.  Only bounded results
(level lists, coefficients, metrics) come back to the driver.
"""

from __future__ import annotations

import math
import posixpath
import uuid
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark.ml.classification import (
    DecisionTreeClassifier, GBTClassifier, LinearSVC, RandomForestClassifier,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor, GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagekit.functions.numeric import keyed_normal, keyed_uniform
from triagekit.operators.likelihood import LogisticModels
from triagekit.session import ensure_checkpoint_dir


def levels(df: DataFrame, column: str) -> list:
    """Sorted non-null levels of a categorical column (a small list)."""
    return sorted(r[0] for r in df.select(column).where(F.col(column).isNotNull()).distinct().collect())


def all_levels(df: DataFrame, columns) -> dict:
    """Sorted non-null levels of several categorical columns, in one pass."""
    columns = list(columns)
    if not columns:
        return {}
    r = df.agg(*[F.collect_set(c).alias(c) for c in columns]).first()
    return {c: sorted(r[c]) for c in columns}


class Design:
    """A design matrix: term names (``variable=level`` or the numeric name),
    the safe column holding each term, and the variable each term belongs to."""

    def __init__(self, frame: DataFrame, terms, columns, owner):
        self.frame, self.terms, self.columns, self.owner = frame, list(terms), list(columns), dict(owner)

    def cols(self, terms=None):
        idx = {t: c for t, c in zip(self.terms, self.columns)}
        return [idx[t] for t in (terms if terms is not None else self.terms)]


def dummy_design(df: DataFrame, categorical, numeric, label: str = "rapid", positive: str = "Y",
                 level_map: dict | None = None) -> Design:
    """Indicator columns for each non-baseline level (baseline = alphabetically first) plus numerics."""
    level_map = level_map or all_levels(df, categorical)
    exprs, terms, owner = [], [], {}
    for c in categorical:
        for lv in level_map[c][1:]:
            exprs.append(F.when(F.col(c) == lv, 1.0).otherwise(0.0))
            terms.append(f"{c}={lv}")
            owner[f"{c}={lv}"] = c
    for c in numeric:
        exprs.append(F.col(c).cast("double"))
        terms.append(c)
        owner[c] = c
    columns = [f"_x{i}" for i in range(len(terms))]
    y = F.when(F.col(label) == positive, 1.0).otherwise(0.0).alias("label_num")
    frame = df.select("*", y, *[e.alias(n) for e, n in zip(exprs, columns)])
    return Design(frame, terms, columns, owner)


def assemble(df: DataFrame, columns, out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=list(columns), outputCol=out, handleInvalid="skip").transform(df)


def glm(df: DataFrame, terms, max_iter: int = 25, weight: str | None = None):
    """Binomial GLM with logit link and intercept, fitted by IRLS in MLlib.

    Stops after 25 iterations or when the coefficients move less than 1e-8,
    the usual stopping rule of a maximum-likelihood GLM fit.
    """
    df = df.drop("features")
    x = VectorAssembler(inputCols=list(terms), outputCol="features").transform(df) if terms else \
        df.withColumn("features", array_to_vector(F.array().cast("array<double>")))
    g = GeneralizedLinearRegression(family="binomial", link="logit", labelCol="label_num",
                                    featuresCol="features", maxIter=max_iter, tol=1e-8, regParam=0.0)
    if weight:
        g = g.setWeightCol(weight)
    return g.fit(x)


def glm_table(model, terms) -> list[tuple]:
    """(term, estimate, std_error, z, p_value, aic) rows; the intercept comes first."""
    s = model.summary
    est = list(model.coefficients) + [model.intercept]
    try:
        se, z, p = s.coefficientStandardErrors, s.tValues, s.pValues
    except Exception:
        # a singular information matrix (a level absent from the fitted rows) has no inverse
        se = z = p = [math.nan] * len(est)
    names = list(terms) + ["(Intercept)"]
    rows = [(n, float(e), float(a), float(b), float(c), float(s.aic)) for n, e, a, b, c in zip(names, est, se, z, p)]
    return rows[-1:] + rows[:-1]


def stepwise_backward(design: Design, parallelism: int = 8):
    """Backward elimination by AIC; a predictor leaves with all its indicator terms.

    Returns ``[(variable, kept, step)]``.  Candidate fits of one step run
    concurrently on the cached design.
    """
    df, owner, terms = design.frame, design.owner, design.terms
    variables = sorted(set(owner[t] for t in terms))
    current = list(variables)
    left = {}
    step = 0

    def aic_without(v):
        ts = [t for t in terms if owner[t] in current and owner[t] != v]
        return v, glm(df, design.cols(ts)).summary.aic

    best = glm(df, design.cols([t for t in terms if owner[t] in current])).summary.aic
    with ThreadPoolExecutor(parallelism) as pool:
        while current:
            trials = list(pool.map(aic_without, current))
            v, aic = min(trials, key=lambda x: (x[1], x[0]))
            if aic >= best:
                break
            step += 1
            best = aic
            current.remove(v)
            left[v] = step
    return [(v, v not in left, left.get(v)) for v in variables]


def profile_interval(design: Design, z2: float = 3.841459) -> list[tuple]:
    """Profile-likelihood interval of every coefficient: where the constrained
    maximum log-likelihood is ``z2 / 2`` below the overall maximum.

    A side on which the likelihood never falls that far has an infinite bound.
    """
    models = LogisticModels(design.frame, design.columns)
    bounds = models.profile_bounds(models.fit()[0], z2 / 2)
    return [(term, *found) for term, found in zip(["(Intercept)", *design.terms], bounds)]


def auc(predictions: DataFrame, score: str = "probability_1") -> float:
    ev = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol="label_num",
                                       metricName="areaUnderROC", numBins=0)
    return float(ev.evaluate(predictions))


def positive_probability(pred: DataFrame) -> DataFrame:
    return pred.withColumn("probability_1", vector_to_array("probability")[1])


def random_forest(train: DataFrame, num_trees=100, mtry="auto", min_node=1, subsample=1.0,
                  max_depth=10, seed=42, weight: str | None = None, bootstrap=True, keep_places=False):
    """A fitted forest; ``keep_places`` stores each row's node per tree, which saves time with many trees."""
    rf = RandomForestClassifier(labelCol="label_num", featuresCol="features", numTrees=num_trees,
                                featureSubsetStrategy=str(mtry), minInstancesPerNode=min_node,
                                subsamplingRate=subsample, maxDepth=max_depth, seed=seed,
                                bootstrap=bootstrap, cacheNodeIds=keep_places)
    if weight:
        rf = rf.setWeightCol(weight)
    return rf.fit(train)


def _leaf_shares(model, sizes) -> tuple[np.ndarray, np.ndarray]:
    """Where each tree's leaves begin, and per node size the positive share that every leaf stands for.

    A leaf below a node that is too small to split stands for that node.  Two
    leaves of one parent that predict the same class count as one, as in any
    fitted forest.
    """
    spark = SparkSession.active()
    path = posixpath.join(ensure_checkpoint_dir(spark), "forests", uuid.uuid4().hex)
    model.write().save(path)
    nodes = (spark.read.parquet(posixpath.join(path, "data")).select("treeID", "nodeData.*")
             .select("treeID", "id", "leftChild", "rightChild", "rawCount", "prediction",
                     (F.col("impurityStats")[1] / (F.col("impurityStats")[0] + F.col("impurityStats")[1])).alias("share"))
             .toPandas().sort_values(["treeID", "id"]))
    tree, count, predicted, share = (nodes[c].to_numpy() for c in ("treeID", "rawCount", "prediction", "share"))
    roots = np.flatnonzero(nodes["id"] == 0)
    inner = nodes["leftChild"].to_numpy() >= 0
    left, right = (nodes[c].to_numpy() + roots[tree] for c in ("leftChild", "rightChild"))
    levels = [roots[inner[roots]]]
    while len(levels[-1]):
        below = np.concatenate((left[levels[-1]], right[levels[-1]]))
        levels.append(below[inner[below]])
    shares = []
    for size in sizes:
        ends, value = ~inner | (count <= size), share.copy()
        for at in reversed(levels):
            ends[at] |= ends[left[at]] & ends[right[at]] & (predicted[left[at]] == predicted[right[at]])
        for at in levels:
            ended = at[ends[at]]
            for child in (left[ended], right[ended]):
                ends[child], value[child] = True, value[ended]
        shares.append(value[~inner])
    return (np.cumsum(~inner) - ~inner)[roots], np.stack(shares)


def node_size_probabilities(model, data: DataFrame, sizes) -> DataFrame:
    """``label_num`` and ``probabilities``: of the positive class, one for each node size.

    The node size only says when to stop splitting: a node of at most so many
    training rows stays whole.  One forest grown with node size 1 therefore
    holds the trees of all larger ones.
    """
    first, shares = _leaf_shares(model, sizes)

    @F.pandas_udf("array<double>")
    def probabilities(leaves: pd.Series) -> pd.Series:
        at = np.stack(leaves).astype(np.int64) + first
        return pd.Series(list(np.stack([s[at].mean(axis=1) for s in shares], axis=1)))

    found = model.copy().setLeafCol("leaves").transform(data)
    return found.select("label_num", probabilities(vector_to_array("leaves")).alias("probabilities"))


def decision_tree(train: DataFrame, min_info_gain=0.0, max_depth=10, seed=42):
    return DecisionTreeClassifier(labelCol="label_num", featuresCol="features", minInfoGain=min_info_gain,
                                  maxDepth=max_depth, seed=seed).fit(train)


def gbt(train: DataFrame, trees=20, rate=0.1, min_node=1, depth=3, seed=42):
    return GBTClassifier(labelCol="label_num", featuresCol="features", maxIter=trees, stepSize=rate,
                         minInstancesPerNode=min_node, maxDepth=depth, seed=seed).fit(train)


def linear_svm(train: DataFrame, cost: float = 0.1, features: str = "features"):
    n = train.count()
    return LinearSVC(labelCol="label_num", featuresCol=features, regParam=1.0 / (cost * n),
                     maxIter=200).fit(train)


def random_fourier(df: DataFrame, terms, dims: int = 64, gamma: float = 0.1, seed: int = 42,
                   out: str = "rff") -> DataFrame:
    """Random Fourier features approximating an RBF kernel exp(-gamma |x - y|^2).

    Weights are keyed normal draws of (seed, output, input), so they are the
    same on every node; a batch of rows is one matrix product.
    """
    spark = df.sparkSession
    w = (spark.range(dims * len(terms))
         .select((F.col("id") / len(terms)).cast("int").alias("o"), (F.col("id") % len(terms)).alias("i"),
                 (keyed_normal(f"{seed}:w", F.col("id")) * math.sqrt(2 * gamma)).alias("w"))
         .orderBy("o", "i").collect())
    b = (spark.range(dims).select("id", (keyed_uniform(f"{seed}:b", F.col("id")) * 2 * math.pi).alias("b"))
         .orderBy("id").collect())
    weights = np.array([r["w"] for r in w]).reshape(dims, len(terms)).T
    shifts = np.array([r["b"] for r in b])

    @F.pandas_udf("array<double>")
    def features(x: pd.Series) -> pd.Series:
        return pd.Series(list(np.cos(np.stack(x) @ weights + shifts) * math.sqrt(2.0 / dims)))

    return df.withColumn(out, array_to_vector(features(F.array(*[F.col(t).cast("double") for t in terms]))))


def regression_tree_splits(df: DataFrame, target: str, inputs, max_depth: int = 3):
    """Split thresholds of a regression tree of ``target`` on ``inputs``.

    Returns ``(target, input, threshold, depth)`` rows read from the fitted
    tree's description.
    """
    import re
    x = VectorAssembler(inputCols=list(inputs), outputCol="features", handleInvalid="skip").transform(
        df.dropna(subset=[target, *inputs]))
    m = DecisionTreeRegressor(labelCol=target, featuresCol="features", maxDepth=max_depth).fit(x)
    out, seen = [], set()
    for line in m.toDebugString.splitlines():
        hit = re.match(r"^(\s*)If \(feature (\d+) <= ([-0-9.Ee]+)\)", line)
        if hit:
            depth = len(hit.group(1)) - 3
            key = (int(hit.group(2)), float(hit.group(3)))
            if key not in seen:
                seen.add(key)
                out.append((target, inputs[key[0]], key[1], max(1, depth)))
    return out
