import pytest
from pyspark.sql import functions as F

from triagekit.operators import scoring as S
from triagekit.plans import scores as P

from oracle import rows_equal

CASES = [
    ("registry_card_score", P.registry_card_score, P.REGISTRY_CARD_SCORE_SQL),
    ("roc_curve", P.roc_curve, P.ROC_CURVE_SQL),
    ("precision_recall_curve", P.precision_recall_curve, P.PRECISION_RECALL_CURVE_SQL),
    ("accuracy_by_threshold", P.accuracy_by_threshold, P.ACCURACY_BY_THRESHOLD_SQL),
    ("auc_ks_gini", P.auc_ks_gini, P.AUC_KS_GINI_SQL),
    ("confusion_metrics", P.confusion_metrics, P.CONFUSION_METRICS_SQL),
    ("quantile_cutoff", P.quantile_cutoff, P.QUANTILE_CUTOFF_SQL),
    ("score_band_outcomes", P.score_band_outcomes, P.SCORE_BAND_OUTCOMES_SQL),
    ("woe_table", P.woe_table, P.WOE_TABLE_SQL),
    ("information_value", P.information_value, P.INFORMATION_VALUE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, data_dir, name, job, sql):
    assert rows_equal(job(spark, data_dir), data_dir, sql) > 0


def test_score_bands_run_the_card_once(spark, small_dir, monkeypatch):
    card = spark.createDataFrame([(400, "Y"), (400, "Y"), (400, "N"), (425, "N"), (412, "Y"), (None, "Y")],
                                 "total int, rapid string")
    monkeypatch.setattr(P, "card_frame", lambda *_: card)
    bands = P.score_band_outcomes(spark, small_dir)
    found = {(r.band, r.rapid): r.n for r in bands.collect()}
    assert len(found) == 50
    assert {k: n for k, n in found.items() if n} == {(1, "Y"): 2, (1, "N"): 1, (12, "Y"): 1, (25, "N"): 1}
    # the range and the bands come from stored counts, not from the card
    assert "ExistingRDD[total#" not in bands._jdf.queryExecution().executedPlan().toString()


def test_equal_scores_give_auc_50_ks_0_gini_0(spark):
    pairs = spark.createDataFrame([(400, "Y"), (400, "N"), (400, "N")], "total int, rapid string")
    r = S.auc_ks_gini(S.threshold_table(pairs)).first()
    assert (r.auc, r.ks, r.gini) == (50.0, 0.0, 0.0)


def test_running_sums_match_brute_force_over_many_ranges(spark):
    rows = [(float(i % 37) * 1.5, i % 3) for i in range(500)]
    df = spark.createDataFrame(rows, "s double, v long").groupBy("s").agg(F.sum("v").alias("v"))
    from triagekit.operators.ranking import running_sums
    got = {r.s: r.v_cum for r in running_sums(df, "s", ["v"], buckets=8).collect()}
    per = {}
    for s, v in rows:
        per[s] = per.get(s, 0) + v
    acc, want = 0, {}
    for s in sorted(per):
        acc += per[s]
        want[s] = acc
    assert got == want
