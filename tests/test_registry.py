import pytest

from triagekit.operators import normalize as N
from triagekit.plans import registry as R
from triagekit.sources.tables import REGISTRY_TEXT_COLUMNS

from oracle import rows_equal

CASES = [
    ("merge_registry_extracts", R.merge_registry_extracts, R.MERGE_REGISTRY_EXTRACTS_SQL),
    ("incident_table", R.incident_table, R.INCIDENT_TABLE_SQL),
    ("prehospital_readings", R.prehospital_readings, R.PREHOSPITAL_READINGS_SQL),
    ("diagnosis_codes", R.diagnosis_codes, R.DIAGNOSIS_CODES_SQL),
    ("code_dictionary", R.code_dictionary, R.CODE_DICTIONARY_SQL),
    ("motor_safety_table", R.motor_safety_table, R.MOTOR_SAFETY_TABLE_SQL),
    ("alcohol_drug_table", R.alcohol_drug_table, R.ALCOHOL_DRUG_TABLE_SQL),
    ("comorbidity_table", R.comorbidity_table, R.COMORBIDITY_TABLE_SQL),
    ("respiratory_assistance_table", R.respiratory_assistance_table, R.RESPIRATORY_ASSISTANCE_TABLE_SQL),
    ("duplicate_incident_keys", R.duplicate_incident_keys, R.DUPLICATE_INCIDENT_KEYS_SQL),
    ("registry_null_profile", R.registry_null_profile, R.REGISTRY_NULL_PROFILE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, data_dir, name, job, sql):
    assert rows_equal(job(spark, data_dir), data_dir, sql) > 0


def test_readings_one_row_per_incident(spark, data_dir):
    df = R.prehospital_readings(spark, data_dir)
    assert df.count() == df.select("incident_id").distinct().count()


def test_normalize_writes_nine_tables(spark, small_dir):
    out = {r["table"]: r["rows"] for r in R.normalize_registry(spark, small_dir).collect()}
    assert len(out) == 9 and all(v > 0 for v in out.values())


def test_patient_table_one_row_per_incident(spark, small_dir):
    df = R.patient_table(spark, small_dir)
    assert df.count() == df.select("incident_id").distinct().count()


def rows_with_repeats(spark):
    blank = dict.fromkeys(REGISTRY_TEXT_COLUMNS)
    rows = [blank | {"incident_id": i, "extract": "a", "sbp": str(i % 3)} for i in range(20)]
    rows += [r | {"extract": "b"} for r in rows[:5]]
    # the same text in another column is another row
    rows += [blank | {"incident_id": 1, "extract": "b", "pulse": "1"}]
    return spark.createDataFrame(rows, "incident_id long, extract string, " + ", ".join(
        f"{c} string" for c in REGISTRY_TEXT_COLUMNS))


def test_only_repeated_rows_are_compared_in_full(spark, monkeypatch):
    df = rows_with_repeats(spark)
    merged = N.merged_registry(df)
    assert "LeftAnti" in merged._jdf.queryExecution().executedPlan().toString()
    expected = sorted([(i, str(i % 3), None) for i in range(20)] + [(1, None, "1")], key=str)
    assert sorted(map(tuple, merged.select("incident_id", "sbp", "pulse").collect()), key=str) == expected
    monkeypatch.setattr(N, "REPEATED_MARKS", 0)
    merged = N.merged_registry(df)
    assert sorted(map(tuple, merged.select("incident_id", "sbp", "pulse").collect()), key=str) == expected


def test_duplicate_keys_are_counted_without_moving_whole_rows(spark):
    dupes = N.duplicate_incident_keys(rows_with_repeats(spark))
    assert [tuple(r) for r in dupes.collect()] == [(1, 2), (1, 2)]
    plan = dupes._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" in plan
    # the digest is the only trace of the other columns behind the scan
    assert not any("icd10_codes" in x for x in plan.splitlines() if "Exchange" in x or "HashAggregate" in x)


def test_code_dictionary_moves_lines_instead_of_whole_texts(spark):
    texts = [("(A1) Fall\n(B2) Burn",), ("(B2) Burn\r\n(A1) Fall",), ("no code",), (None,)]
    found = N.code_dictionary(spark.createDataFrame(texts, "icd10_descriptions string"))
    assert sorted(map(tuple, found.collect())) == [("A1", "Fall"), ("B2", "Burn")]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not any("icd10_descriptions" in x for x in plan.splitlines() if "Exchange" in x or "HashAggregate" in x)
