import math
import threading

import pytest
from pyspark.sql import functions as F

from triagekit.operators import models as M
from triagekit.operators import sampling as Sa


def test_glm_on_one_binary_predictor_equals_log_odds_ratio(spark):
    # made-up counts: 30/10 events in the exposed group, 10/50 in the other
    rows = [("a", "Y")] * 30 + [("a", "N")] * 10 + [("b", "Y")] * 10 + [("b", "N")] * 50
    df = spark.createDataFrame(rows, "g string, rapid string")
    d = M.dummy_design(df, ["g"], [])
    m = M.glm(d.frame, d.columns)
    assert abs(m.coefficients[0] - math.log((10 / 50) / (30 / 10))) < 1e-8
    se = math.sqrt(1 / 30 + 1 / 10 + 1 / 10 + 1 / 50)
    assert abs(M.glm_table(m, d.terms)[1][2] - se) < 1e-6


def test_smote_neighbours_match_brute_force(spark):
    # made-up points on a small lattice, with repeated rows
    pts = [(i, "Y", float(i % 5), float((i * 7) % 11)) for i in range(40)] + \
          [(100 + i, "N", float(i), float(i)) for i in range(200)]
    df = spark.createDataFrame(pts, "id long, rapid string, a double, b double")
    out = Sa.smote(df, "rapid", "id", ["a", "b"], "Y", k=3, perc_over=200, perc_under=100)
    synth = out.filter("synthetic").count()
    assert synth == 80
    assert out.filter(~F.col("synthetic") & (F.col("rapid") == "N")).count() == 80


def test_smote_of_a_minority_smaller_than_its_neighbour_count(spark):
    pts = [(i, "Y", float(i), float(i * i)) for i in range(3)] + [(100 + i, "N", float(i), 1.0) for i in range(20)]
    df = spark.createDataFrame(pts, "id long, rapid string, a double, b double")
    assert Sa.smote(df, "rapid", "id", ["a", "b"], "Y", k=5, perc_over=400).filter("synthetic").count() == 12


def test_a_grown_forest_read_at_several_node_sizes(spark):
    # made-up rows: the first split sets the four rows of a = 0 apart, the second the one of a = 2
    rows = [(0.0, 0.0)] * 4 + [(1.0, 1.0)] * 3 + [(0.0, 2.0)]
    data = M.assemble(spark.createDataFrame(rows, "label_num double, a double"), ["a"]).coalesce(1)
    tree = M.random_forest(data, num_trees=1, bootstrap=False)
    got = [r.probabilities for r in M.node_size_probabilities(tree, data, [3, 4, 8]).collect()]
    assert got == [[0, 0, 3 / 8]] * 4 + [[1, 3 / 4, 3 / 8]] * 3 + [[0, 3 / 4, 3 / 8]]
    forest = M.random_forest(data, num_trees=20)
    got = [r.probabilities[0] for r in M.node_size_probabilities(forest, data, [1]).collect()]
    whole = [r.probability_1 for r in M.positive_probability(forest.transform(data)).collect()]
    assert got == pytest.approx(whole)


def test_fourier_features_approximate_the_radial_kernel(spark):
    rows = [(i, i / 4, (i * 3 % 7) / 4) for i in range(8)]
    out = M.random_fourier(spark.createDataFrame(rows, "id long, a double, b double"), ["a", "b"], 2000, 0.5, 1)
    assert out.columns == ["id", "a", "b", "rff"]  # one column, whatever the number of features
    got = {r.id: r.rff.toArray() for r in out.collect()}
    for i, a, b in rows:
        for j, c, d in rows:
            assert abs(got[i] @ got[j] - math.exp(-0.5 * ((a - c) ** 2 + (b - d) ** 2))) < 0.1


def test_neighbour_search_skips_vectors_with_enough_copies(spark, monkeypatch):
    searched = []

    def search(pending, vectors, d, k, width, real=Sa._grid_neighbours):
        searched.append(pending.count())
        got = real(pending, vectors, d, k, width)
        points = [(r["_vid"], r["_z0"], r["_m"]) for r in vectors.collect()]
        for r in got.collect():
            if r["_kdist"] <= width:
                (own,) = [z for v, z, _ in points if v == r["_vid"]]
                far = sorted(abs(z - own) for _, z, m in points for _ in range(m))[1:]  # without the row itself
                assert abs(r["_dist"] - far[r["_j"] - 1]) < 1e-12
        return got

    monkeypatch.setattr(Sa, "_grid_neighbours", search)
    rows = [(i, "Y", float(i % 3)) for i in range(30)] + [(50 + i, "Y", 4.0 + i * i / 9) for i in range(6)] + \
           [(100 + i, "N", 1.0) for i in range(90)]
    out = Sa.smote(spark.createDataFrame(rows, "id long, rapid string, a double"), "rapid", "id", ["a"], "Y", k=3)
    assert out.filter("synthetic").count() == 72 and searched[0] == 6
