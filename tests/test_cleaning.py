import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from triagekit.operators import cleaning as C
from triagekit.operators import impute as I
from triagekit.operators.aggregate import group_mode
from triagekit.plans import cleaning as P

from oracle import rows_equal

CASES = [
    ("cohort_filter", P.cohort_filter, P.COHORT_FILTER_SQL),
    ("repair_age_units", P.repair_age_units, P.REPAIR_AGE_UNITS_SQL),
    ("apply_record_patches", P.apply_record_patches, P.APPLY_RECORD_PATCHES_SQL),
    ("location_mode_lookup", P.location_mode_lookup, P.LOCATION_MODE_LOOKUP_SQL),
    ("impute_location_cascade", P.impute_location_cascade, P.IMPUTE_LOCATION_CASCADE_SQL),
    ("impute_location_iterative", P.impute_location_iterative, P.IMPUTE_LOCATION_ITERATIVE_SQL),
    ("impute_location_from_dispatch", P.impute_location_from_dispatch, P.IMPUTE_LOCATION_FROM_DISPATCH_SQL),
    ("merge_dispatch_responses", P.merge_dispatch_responses, P.MERGE_DISPATCH_RESPONSES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, data_dir, name, job, sql):
    assert rows_equal(job(spark, data_dir), data_dir, sql) > 0


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_on_odd_rows(spark, name, job, sql):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    rows_equal(job(spark, odd), odd, sql)


def test_group_mode_ties_go_to_smallest(spark):
    df = spark.createDataFrame([("g", v) for v in ("b", "a", "b", "a", None)], "g string, v string")
    assert group_mode(df, "g", "v").first()["mode"] == "a"


def test_null_group_and_valueless_group_stay_null(spark):
    t = spark.createDataFrame(
        [(1, None, "A1", "F1", None), (2, "00001", None, None, None), (3, None, None, "F2", None),
         (4, None, None, "F2", None)],
        "incident_id long, injury_zip string, agency string, facility string, county string")
    out = {r.incident_id: r for r in I.impute_location_cascade(t, checkpoint=False).collect()}
    assert out[2].zip_imp == "00001"
    assert out[3].zip_imp is None and out[4].zip_imp is None


def test_modes_are_joined_without_moving_the_rows(spark):
    w = spark.createDataFrame([("F1", "00001", 2), ("F1", "00002", 1), ("F1", None, 1), (None, None, 4), ("F2", None, 1)],
                              "facility string, zip_imp string, w long")
    filled = I.fill_by_mode(w, "zip_imp", "facility", checkpoint=True)
    assert sorted(map(tuple, filled.select("facility", "zip_imp", "w").collect()), key=str) == [
        ("F1", "00001", 1), ("F1", "00001", 2), ("F1", "00002", 1), ("F2", None, 1), (None, None, 4)]
    plan = filled._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_donor_rows_count_each_and_are_read_once(spark):
    t = spark.createDataFrame([(1, None, "A1", None, None), (1, None, "A1", None, None), (2, None, None, None, None)],
                              "incident_id long, injury_zip string, agency string, facility string, county string")
    # equal donors stand for different responses
    donors = spark.createDataFrame([("00002", "A1", "F2"), ("00002", "A1", "F2"), ("00001", "A1", "F1"),
                                    (None, "A1", "F1"), ("00009", None, "F9")],
                                   "zip string, agency string, destination string")
    out = I.impute_location_from_dispatch(t, donors)
    assert sorted(map(tuple, out.select("incident_id", "zip_imp", "ems_imp", "facility_imp").collect())) == [
        (1, "00002", "A1", "F2"), (1, "00002", "A1", "F2"), (2, None, None, None)]
    assert "ExistingRDD" not in out._jdf.queryExecution().executedPlan().toString()


def test_imputation_never_adds_nulls_or_changes_values(spark, data_dir):
    from triagekit.sources.tables import registry
    t = I.location_tuples(registry(spark, data_dir))
    out = I.impute_location_cascade(t)
    bad = out.filter((F.col("injury_zip").isNotNull() & (F.col("zip_imp") != F.col("injury_zip")))
                     | (F.col("agency").isNotNull() & (F.col("ems_imp") != F.col("agency"))))
    assert bad.count() == 0
    assert out.count() == t.count()
    assert out.filter(F.col("zip_imp").isNull()).count() <= t.filter(F.col("injury_zip").isNull()).count()


def _dates(spark, **kw):
    cols = dict(inc=None, adm=None, ed=None, dis=None, ord=None, icu=None,
                ed_disposition=None, hospital_disposition=None)
    cols.update(kw)
    schema = ("inc date, adm date, ed date, dis date, ord date, icu int, "
              "ed_disposition string, hospital_disposition string")
    return spark.createDataFrame([tuple(cols[k] for k in
                                        ("inc", "adm", "ed", "dis", "ord", "icu",
                                         "ed_disposition", "hospital_disposition"))], schema)


def test_rule_a4_died_in_hospital_with_icu_days(spark):
    d = dt.date(2018, 3, 1)
    r = C.fill_discharge_date(_dates(spark, inc=d, adm=d, icu=4, ed_disposition="Intensive Care Unit",
                                     hospital_disposition="Deceased/Expired")).first()
    assert r.discharge_filled == dt.date(2018, 3, 5) and r.fill_rule == "A4"


def test_rule_b1_moves_discharge_to_admission_year(spark):
    r = C.repair_date_order(C.fill_discharge_date(
        _dates(spark, inc=dt.date(2018, 1, 2), adm=dt.date(2018, 1, 3), dis=dt.date(2017, 1, 5)))).first()
    assert r.discharge_repaired == dt.date(2018, 1, 5) and r.order_rule == "B1"


def test_each_missing_discharge_fires_one_rule(spark, data_dir):
    from triagekit.sources.tables import registry
    f = C.fill_discharge_date(C.parsed_dates(registry(spark, data_dir)))
    missing = f.filter(F.col("dis").isNull() & F.col("ord").isNull())
    assert missing.filter(F.col("fill_rule").isNull()).count() == 0
    assert missing.filter(F.col("adm").isNotNull() & F.col("discharge_filled").isNull()).count() == 0


def test_clean_registry_one_row_per_incident(spark, small_dir):
    df = P.clean_registry(spark, small_dir)
    assert df.count() == df.select("incident_id").distinct().count() > 0
