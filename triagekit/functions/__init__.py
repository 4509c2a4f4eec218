"""Scalar ``Column`` builders; all are built-in Spark expressions."""

from triagekit.functions.clinical import (
    age_band, age_decimal, age_years, cut_closed, day_part, gcs_severity,
    helicopter_label, is_critical, rapid_label, transport_mode, vital_deviations,
    vital_flags,
)
from triagekit.functions.dates import clock_hour, minutes_between, parse_date, parse_datetime
from triagekit.functions.geo import drive_miles, ground_minutes, haversine
from triagekit.functions.numeric import keyed_normal, keyed_uniform, round_half_even, safe_div
from triagekit.functions.text import (
    blank_to_null, first_token, in_list, is_blank, name_key, pad_zip, to_int, to_number,
)

__all__ = [
    "age_band", "age_decimal", "age_years", "blank_to_null", "clock_hour", "cut_closed",
    "day_part", "drive_miles", "first_token", "ground_minutes", "haversine",
    "helicopter_label", "in_list", "is_blank", "is_critical", "keyed_normal", "keyed_uniform",
    "minutes_between", "name_key", "pad_zip", "parse_date", "parse_datetime", "rapid_label",
    "round_half_even", "safe_div", "to_int", "to_number", "transport_mode",
    "vital_flags",
]
