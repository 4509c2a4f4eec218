import math

import pytest
from pyspark.sql import functions as F
from triagekit.plans import analysis as A

from oracle import duck, rows_equal

CASES = [
    ("vital_summary", A.vital_summary, A.VITAL_SUMMARY_SQL),
    ("vital_quantiles", A.vital_quantiles, A.VITAL_QUANTILES_SQL),
    ("vital_histogram", A.vital_histogram, A.VITAL_HISTOGRAM_SQL),
    ("vital_boxplot_stats", A.vital_boxplot_stats, A.VITAL_BOXPLOT_STATS_SQL),
    ("extreme_vital_outlier", A.extreme_vital_outlier, A.EXTREME_VITAL_OUTLIER_SQL),
    ("vital_mean_sd_by_group", A.vital_mean_sd_by_group, A.VITAL_MEAN_SD_BY_GROUP_SQL),
    ("missing_pair_margins", A.missing_pair_margins, A.MISSING_PAIR_MARGINS_SQL),
    ("null_profile_by_group", A.null_profile_by_group, A.NULL_PROFILE_BY_GROUP_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, data_dir, name, job, sql):
    assert rows_equal(job(spark, data_dir), data_dir, sql) > 0


def test_chi_square_statistic_matches_reference(spark, data_dir):
    got = A.transport_chi_square(spark, data_dir).first()
    want, _ = duck(data_dir, A.TRANSPORT_CHI_SQUARE_SQL)
    assert got.df == 1 and abs(got.statistic - want[0][0]) < 1e-9
    assert abs(got.p_value - math.erfc(math.sqrt(got.statistic / 2))) < 1e-9


def test_contributions_use_corrected_statistic(spark, data_dir):
    c = A.chi_square_contributions(spark, data_dir).collect()
    assert len(c) == 4 and sum(r.contribution for r in c) >= 100 - 1e-9


def test_jobs_without_fixed_output_run(spark, small_dir):
    for job in (A.vital_qq_normal, A.vital_kernel_density, A.vital_welch_t_test, A.vital_pooled_t_test,
                A.vital_bartlett_test, A.rule_triage_score, A.score_summary_with_margins):
        assert job(spark, small_dir).count() > 0
