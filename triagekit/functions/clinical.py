"""Clinical rules as ``Column`` expressions: age, coma scale, vitals, labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from triagekit import constants as K
from triagekit.functions.numeric import round_half_even
from triagekit.functions.text import col, in_list


def age_years(age: Column, units: Column) -> Column:
    """Whole years of age from a value and its unit; other units give null."""
    return (
        F.when(units.isNull() | (units == "Years"), F.floor(age))
        .when(units == "Months", F.floor(age / 12))
        .when(units == "Days", F.floor(age / 365))
        .try_cast("int")
    )


def age_decimal(age: Column, units: Column) -> Column:
    """Decimal years of age, to two places (half to even)."""
    raw = (
        F.when(units.isNull() | (units == "Years"), age)
        .when(units == "Months", age / 12)
        .when(units == "Days", age / 365)
    )
    return round_half_even(raw, 2)


def age_band(years: Column) -> Column:
    """One of eight age bands from whole years; negative or null gives null."""
    expr = None
    for lo, hi, label in K.AGE_BANDS:
        cond = years >= lo if hi is None else (years >= lo) & (years <= hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def day_part(hour: Column) -> Column:
    """Night, Morning, Afternoon or Evening from an hour 0-23; other hours give null."""
    labels = [next(lbl for lo, hi, lbl in K.DAY_PARTS if lo <= h <= hi) for h in range(24)]
    return F.get(F.array(*[F.lit(x) for x in labels]), hour)


def gcs_severity(total: Column) -> Column:
    """Minor, Mild, Moderate or Severe from a recorded coma-scale total."""
    return (
        F.when((total == 0) | (total > 14), "Minor")
        .when(total <= 8, "Severe")
        .when(total <= 12, "Moderate")
        .when(total <= 14, "Mild")
    )


def is_critical(ed_disposition: Column, hospital_disposition: Column,
                critical_ed=K.CRITICAL_ED, critical_hospital=K.CRITICAL_HOSPITAL) -> Column:
    """Critical case: death, intensive care, surgery or transfer; never null."""
    return in_list(ed_disposition, critical_ed) | in_list(hospital_disposition, critical_hospital)


def rapid_label(critical: Column, stay_days: Column) -> Column:
    """``Y`` when the case needs rapid transport, else ``N``."""
    return F.when(critical | F.coalesce(stay_days > 1, F.lit(False)), "Y").otherwise("N")


def helicopter_label(rapid: Column, minutes: Column, limit: int = K.HELICOPTER_MINUTES) -> Column:
    """``Y`` when rapid and the ground trip takes longer than ``limit`` minutes."""
    return F.when((rapid == "Y") & F.coalesce(minutes > limit, F.lit(False)), "Y").otherwise("N")


def transport_mode(transport: Column) -> Column:
    """``air`` for helicopter or airplane, ``ground`` for any other known mode."""
    return F.when(transport.isNull(), None).when(transport.isin(*K.AIR_MODES), "air").otherwise("ground")


def _age_range(years: Column, table, pick) -> tuple[Column, Column]:
    lo_expr = hi_expr = None
    for row in table:
        amin, amax = row[0], row[1]
        cond = years >= amin if amax is None else (years >= amin) & (years <= amax)
        lo, hi = pick(row)
        lo_expr = F.when(cond, lo) if lo_expr is None else lo_expr.when(cond, lo)
        hi_expr = F.when(cond, hi) if hi_expr is None else hi_expr.when(cond, hi)
    return lo_expr, hi_expr


def _flag(x: Column, lo: Column, hi: Column, zero_is_out: bool) -> Column:
    inside = (x >= lo) & (x <= hi)
    out = F.when(x.isNull(), 1)
    if zero_is_out:
        out = out.when(x == 0, 0)
    return out.when(lo.isNull(), 0).when(inside, 1).otherwise(0)


def _deviation(x: Column, lo: Column, hi: Column, zero_is_zero: bool) -> Column:
    out = F.when(x.isNull() | lo.isNull(), 0.0)
    if zero_is_zero:
        out = out.when(x == 0, 0.0)
    return out.when(x < lo, x - lo).when(x > hi, x - hi).otherwise(0.0)


def sbp_range(years: Column, for_deviation: bool = False) -> tuple[Column, Column]:
    pick = (lambda r: (r[4], r[5])) if for_deviation else (lambda r: (r[2], r[3]))
    return _age_range(years, K.SBP_RANGES, pick)


def respiration_range(years: Column) -> tuple[Column, Column]:
    return _age_range(years, K.RESPIRATION_RANGES, lambda r: (r[2], r[3]))


def pulse_range(age: Column, units: Column) -> tuple[Column, Column]:
    lo_expr = hi_expr = None
    unit = F.coalesce(units, F.lit("Years"))
    for u, amin, amax, lo, hi in K.PULSE_RANGES:
        cond = (unit == u) & (age >= amin)
        if amax is not None:
            cond = cond & (age < amax)
        lo_expr = F.when(cond, lo) if lo_expr is None else lo_expr.when(cond, lo)
        hi_expr = F.when(cond, hi) if hi_expr is None else hi_expr.when(cond, hi)
    return lo_expr, hi_expr


def vital_flags(sbp, respiration, pulse, oximetry, age, units, years) -> dict[str, Column]:
    """1 when a vital is in its normal range for the age (or missing), else 0."""
    sbp, respiration, pulse, oximetry = map(col, (sbp, respiration, pulse, oximetry))
    s_lo, s_hi = sbp_range(years)
    r_lo, r_hi = respiration_range(years)
    p_lo, p_hi = pulse_range(age, units)
    o_lo, o_hi = F.lit(K.OXIMETRY_RANGE[0]), F.lit(K.OXIMETRY_RANGE[1])
    return {
        "sbp_in_range": _flag(sbp, s_lo, s_hi, True),
        "respiration_in_range": _flag(respiration, r_lo, r_hi, True),
        "pulse_in_range": _flag(pulse, p_lo, p_hi, False),
        "oximetry_in_range": _flag(oximetry, o_lo, o_hi, True),
    }


def vital_deviations(sbp, respiration, pulse, oximetry, age, units, years) -> dict[str, Column]:
    """Signed distance of each vital from the nearest normal bound; 0 inside."""
    sbp, respiration, pulse, oximetry = map(col, (sbp, respiration, pulse, oximetry))
    s_lo, s_hi = sbp_range(years, for_deviation=True)
    r_lo, r_hi = respiration_range(years)
    p_lo, p_hi = pulse_range(age, units)
    o_lo, o_hi = F.lit(K.OXIMETRY_RANGE[0]), F.lit(K.OXIMETRY_RANGE[1])
    return {
        "sbp_deviation": _deviation(sbp, s_lo, s_hi, True),
        "respiration_deviation": _deviation(respiration, r_lo, r_hi, True),
        "pulse_deviation": _deviation(pulse, p_lo, p_hi, False),
        "oximetry_deviation": _deviation(oximetry, o_lo, o_hi, True),
    }


def cut_closed(x: Column, breaks, closed: str) -> Column:
    """Interval label of ``x`` for open-ended bins over ``breaks``.

    ``closed="left"`` gives ``[lo,hi)`` labels, ``"right"`` gives ``(lo,hi]``;
    the outer bins run to ``-Inf`` and ``Inf``. Null stays null.
    """
    edges = ["-Inf"] + [str(b) for b in breaks] + ["Inf"]
    expr = None
    for i in range(len(edges) - 1):
        lo, hi = edges[i], edges[i + 1]
        if closed == "left":
            label = f"[{lo},{hi})"
            cond = x < float(hi) if hi != "Inf" else x.isNotNull()
        else:
            label = f"({lo},{hi}]"
            cond = x <= float(hi) if hi != "Inf" else x.isNotNull()
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr
