import math
from triagekit.operators.normalize import PATIENT_COLUMNS, patient_table


def test_numbers_beyond_six_digits_are_compared_exactly():
    from oracle import _norm
    assert _norm(100000000001) != _norm(100000041998)
    assert _norm(5) == _norm(5.0)


def test_patient_record_is_one_whole_row(spark):
    other = {c: None for c in PATIENT_COLUMNS}
    rows = [other | {"incident_id": 1, "age": "3", "age_units": "Years", "agency": "B"},
            other | {"incident_id": 1, "age": "40", "age_units": "Months"},
            other | {"incident_id": 2}]
    schema = ", ".join(f"{c} {'long' if c == 'incident_id' else 'string'}" for c in PATIENT_COLUMNS)
    got = {r.incident_id: r for r in patient_table(spark.createDataFrame(rows, schema)).collect()}
    assert (got[1].age, got[1].age_units, got[1].agency) == ("3", "Years", "B")
    assert len(got) == 2 and got[2].age is None
