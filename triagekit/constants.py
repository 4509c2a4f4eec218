"""Clinical and coding constants of the triage rules, kept together as data."""

from __future__ import annotations

# Values meaning "unknown" in categorical registry fields.
UNKNOWN = ("Not Applicable", "Not Known", "Not Known/Not Recorded")
# Placeholder typed when a drop-down was left untouched.
SELECT_PLACEHOLDER = "-Select-"

# Recodes of child-record values (source value -> canonical value).
AIRBAG_RECODE = {"-Select-": "Not Applicable", "Not Known/Not Recorded": "Not Applicable"}
SAFETY_RECODE = {"-Select-": "None", "Not Known/Not Recorded": "None"}
ALCOHOL_RECODE = {
    "No(confirmed by test)": "No",
    "No(not tested)": "No",
    "Not Applicable": "No",
    "Not Known": "No",
    "Not Known/Not Recorded": "No",
    "Yes(confirmed by test [beyond legal limits])": "Yes",
    "Yes(confirmed by test [trace levels])": "Yes",
}
DRUG_RECODE = {
    "No(confirmed by test)": "No",
    "No (confirmed by test)": "No",
    "Not Applicable": "No",
    "Not Known": "No",
    "Not Known/Not Recorded": "No",
    "Not Performed": "No",
    "Yes (confirmed by test [illegal use drug])": "Yes",
    "Yes (confirmed by test [prescription drug])": "Yes",
}

# Airbag and safety-device values that do not indicate a vehicle accident.
NO_VEHICLE_AIRBAG = ("Not Applicable", "Airbag Not Deployed")
NO_VEHICLE_SAFETY = ("None",)

# Age units accepted by the cohort, and the age bands in order.
AGE_UNITS = ("Years", "Months", "Days")
AGE_BANDS = (
    (0, 0, "<1"),
    (1, 5, "1-5"),
    (6, 10, "6-10"),
    (11, 17, "11-17"),
    (18, 34, "18-34"),
    (35, 49, "35-49"),
    (50, 64, "50-64"),
    (65, None, "65+"),
)

# Parts of the day by hour: (first hour, last hour, label).
DAY_PARTS = ((0, 5, "Night"), (6, 11, "Morning"), (12, 17, "Afternoon"), (18, 23, "Evening"))

# Coma-scale part maxima: eye 4, verbal 5, motor 6.
GCS_MAX = {"eye": 4, "verbal": 5, "motor": 6}

# ED and hospital dispositions that make a case critical.
CRITICAL_ED = ("Deceased/Expired", "Intensive Care Unit", "Operating room",
               "Transferred to another hospital")
CRITICAL_HOSPITAL = ("Deceased/Expired", "Died in the hospital")
# Transport modes that count as air transport.
AIR_MODES = ("Medevac/HEMS", "Fixed-Wing/Airplane")
# Ground minutes above which a rapid case needs a helicopter (label rule).
HELICOPTER_MINUTES = 59
# Ground minutes above which the calculator recommends a helicopter.
CALCULATOR_MINUTES = 60
# Date-repair dispositions.
DIED = "Deceased/Expired"
TRANSFERRED = "Transferred to another hospital"
DIED_IN_HOSPITAL = ("Deceased/Expired", "Died in the hospital")

# Normal vital ranges, both ends included.
# SBP by whole years of age: (min age, max age, flag low, flag high, deviation low, deviation high).
SBP_RANGES = (
    (0, 0, 72, 104, 72, 104),
    (1, 2, 86, 106, 86, 106),
    (3, 5, 89, 112, 89, 112),
    (6, 9, 97, 115, 97, 115),
    (10, 11, 102, 120, 101, 120),
    (12, 15, 110, 131, 110, 131),
    (16, None, 90, 120, 90, 120),
)
# Respiration by whole years of age: (min age, max age, low, high).
RESPIRATION_RANGES = (
    (0, 0, 30, 53),
    (1, 2, 22, 37),
    (3, 5, 20, 28),
    (6, 9, 18, 25),
    (10, 11, 18, 25),
    (12, 15, 12, 20),
    (16, None, 12, 18),
)
# Pulse by recorded age: (unit, min age inclusive, max age exclusive, low, high).
PULSE_RANGES = (
    ("Days", 0, 28, 100, 205),
    ("Days", 28, None, 100, 190),
    ("Months", 1, 13, 100, 190),
    ("Months", 13, 25, 98, 140),
    ("Years", 1, 3, 98, 140),
    ("Years", 3, 6, 80, 120),
    ("Years", 6, 12, 75, 118),
    ("Years", 12, None, 60, 100),
)
# Oximetry is normal from 95 to 100 at any age.
OXIMETRY_RANGE = (95, 100)

# Outliers nulled before imputation.
RESPIRATION_OUTLIER = 120
PULSE_OUTLIER = 273

# Calculator bins: breaks and which side is closed.
CALCULATOR_BREAKS = {
    "oximetry": ((92, 95, 98), "left"),
    "sbp": ((100, 145, 170), "left"),
    "pulse": ((65, 75, 100), "right"),
}
# Calculator base points and the scale of the points card.
CALCULATOR_BASE = 334
CARD_POINTS = 500          # points at the reference odds
CARD_ODDS = 1.0 / 15.0     # reference odds (1 to 15)
CARD_PDO = 30              # points to double the odds
RAPID_PROBABILITY = 0.8    # calculator probability above which transport is rapid

# Information-value strength labels: (upper bound, label); the last has no bound.
IV_STRENGTH = ((0.02, "useless"), (0.1, "weak"), (0.3, "medium"), (0.5, "strong"))
IV_ZERO_COUNT = 0.9

# Calculator labels.
NEED_RAPID = "Need Rapid Transport"
NO_NEED_RAPID = "Not needed Rapid Transport"
RECOMMEND_AIR = "Recommend HEMS Transport"
RECOMMEND_GROUND = "Recommend Ground Ambulance"

# Dispatch records that are scene responses.
SCENE_SERVICE = "911 Response (Scene)"
