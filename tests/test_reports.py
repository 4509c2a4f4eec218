from triagekit.plans import reports

from oracle import rows_equal


def test_utilization_report_matches_reference(spark, data_dir):
    n = rows_equal(reports.utilization_report(spark, data_dir), data_dir,
                   reports.UTILIZATION_REPORT_SQL)
    assert n > 0


def test_transport_crosstab_matches_reference(spark, data_dir):
    df = reports.transport_outcome_crosstab(spark, data_dir)
    assert rows_equal(df, data_dir, reports.TRANSPORT_OUTCOME_CROSSTAB_SQL) == 4
