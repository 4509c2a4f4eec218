"""Building blocks for the DuckDB reference SQL kept beside each job.

The reference queries restate what a job returns in plain SQL over the same
input tables (registered as views under their own names), so tests can run
both engines and compare.  These helpers only produce SQL text.
"""

from __future__ import annotations

WS = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"
DECIMAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_RE = r"^[+-]?[0-9]+$"


def blank(c: str) -> str:
    """The cell, or NULL when it is null, white space only or ``NA``."""
    return f"(CASE WHEN {c} IS NULL OR trim({c}, {WS}) = '' OR {c} = 'NA' THEN NULL ELSE {c} END)"


def num(c: str) -> str:
    """Trimmed text as DOUBLE when it is a decimal number, else NULL."""
    t = f"trim({c}, {WS})"
    return f"(CASE WHEN regexp_full_match({t}, '{DECIMAL_RE}') THEN TRY_CAST({t} AS DOUBLE) END)"


def integer(c: str) -> str:
    t = f"trim({c}, {WS})"
    return f"(CASE WHEN regexp_full_match({t}, '{INTEGER_RE}') THEN TRY_CAST({t} AS INTEGER) END)"


def pad(c: str) -> str:
    return f"(CASE WHEN regexp_full_match({c}, '[0-9]{{1,4}}') THEN lpad({c}, 5, '0') ELSE {c} END)"


def key(c: str) -> str:
    return f"upper(trim({c}, {WS}))"


def mdy(c: str) -> str:
    return f"TRY_CAST(try_strptime({c}, '%m/%d/%Y') AS DATE)"


def mdy_hm(c: str) -> str:
    return f"try_strptime({c}, '%m/%d/%Y %H:%M')"


def hour(c: str) -> str:
    return (f"(CASE WHEN regexp_full_match({c}, '([01]?[0-9]|2[0-3]):[0-9]{{2}}') "
            f"THEN CAST(regexp_extract({c}, '^([0-9]+):', 1) AS INTEGER) END)")


def day_part(h: str) -> str:
    return (f"(CASE WHEN {h} BETWEEN 0 AND 5 THEN 'Night' WHEN {h} BETWEEN 6 AND 11 THEN 'Morning' "
            f"WHEN {h} BETWEEN 12 AND 17 THEN 'Afternoon' WHEN {h} BETWEEN 18 AND 23 THEN 'Evening' END)")


def haversine_miles(lon1: str, lat1: str, lon2: str, lat2: str) -> str:
    a = (f"(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1})) * "
         f"cos(radians({lat2})) * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))")
    return f"((12756274.0 * asin(least(1.0, sqrt({a})))) / 1609.344)"


def drive_miles(miles: str) -> str:
    return f"(round_even((({miles}) + 1) * 1.3 * 100.0, 0) / 100.0)"


def ground_minutes(dm: str) -> str:
    return f"CAST(round_even(({dm}) / 30.0 * 60.0, 0) AS INTEGER)"


def blank_registry(columns) -> str:
    """SELECT list normalising blanks in the given registry text columns."""
    return ", ".join(f"{blank(c)} AS {c}" for c in columns)


#: Registry text columns, in table order.
REGISTRY_COLUMNS = [
    "incident_date", "incident_time", "notified_date", "notified_time", "arrived_on_scene",
    "left_scene", "admission_date", "admission_time", "ed_discharge_date", "ed_discharge_time",
    "ed_disposition", "ed_death", "payer", "discharge_date", "hospital_disposition",
    "discharge_order_date", "icu_days", "county", "state", "cause", "injury_zip", "transfer",
    "injury_severity", "location", "age", "age_units", "ethnicity", "gender", "transport",
    "agency", "facility", "gcs_eye_text", "gcs_verbal_text", "gcs_motor_text", "gcs_total",
    "oximetry", "pulse", "respiration", "sbp", "airbag", "safety_device", "alcohol", "drug",
    "comorbidity", "respiratory_assistance", "icd10_codes", "icd10_descriptions",
]

#: CTE ``reg``: registry rows with blanks as NULL.
REG_CTE = f"reg AS (SELECT incident_id, {blank_registry(REGISTRY_COLUMNS)} FROM registry_extract)"

#: CTE ``fac``: facility key to coordinates (smallest padded ZIP per key).
FAC_CTE = (f"fac0 AS (SELECT {key('facility_name')} AS fkey, min({pad('zip_code')}) AS fzip "
           f"FROM facility_sites GROUP BY 1), "
           f"fac AS (SELECT fkey, latitude AS flat, longitude AS flon FROM fac0 "
           f"LEFT JOIN zip_centroids z ON fac0.fzip = z.zip)")


def ground_minutes_join(alias: str, zip_col: str, fac_col: str) -> str:
    """LEFT JOINs adding scene (s_) and facility coordinates to ``alias``."""
    return (f"LEFT JOIN zip_centroids s ON {pad(f'{alias}.{zip_col}')} = s.zip "
            f"LEFT JOIN fac ON {key(f'{alias}.{fac_col}')} = fac.fkey")


GROUND_MINUTES_EXPR = ground_minutes(drive_miles(haversine_miles("s.longitude", "s.latitude",
                                                                 "fac.flon", "fac.flat")))

CRITICAL_EXPR = ("(coalesce(ed_disposition IN ('Deceased/Expired', 'Intensive Care Unit', "
                 "'Operating room', 'Transferred to another hospital'), false) OR "
                 "coalesce(hospital_disposition IN ('Deceased/Expired', 'Died in the hospital'), false))")

#: CTE ``outcomes``: outcome labels per distinct tuple (needs ``reg`` and ``fac``).
OUTCOMES_CTE = f"""
otup AS (SELECT DISTINCT incident_id, ed_disposition, hospital_disposition, admission_date,
                discharge_date, injury_zip, facility FROM reg),
outcomes AS (
  SELECT o.*, {GROUND_MINUTES_EXPR} AS ground_minutes,
         datediff('day', {mdy('o.admission_date')}, {mdy('o.discharge_date')}) AS stay_days
  FROM otup o {ground_minutes_join('o', 'injury_zip', 'facility')}),
labels AS (
  SELECT *, CASE WHEN {CRITICAL_EXPR} OR coalesce(stay_days > 1, false) THEN 'Y' ELSE 'N' END AS rapid
  FROM outcomes),
labels2 AS (
  SELECT *, CASE WHEN rapid = 'Y' AND coalesce(ground_minutes > 59, false) THEN 'Y' ELSE 'N' END
         AS helicopter FROM labels),
inc_labels AS (
  SELECT incident_id, max(rapid) AS rapid, max(helicopter) AS helicopter,
         bool_or(ground_minutes IS NOT NULL) AS minutes_known
  FROM labels2 GROUP BY incident_id)
"""

TRANSPORT_CTE = """
inc_mode AS (
  SELECT incident_id, CASE WHEN min(transport) IS NULL THEN NULL
                           WHEN min(transport) IN ('Medevac/HEMS', 'Fixed-Wing/Airplane') THEN 'air'
                           ELSE 'ground' END AS mode
  FROM reg GROUP BY incident_id)
"""
