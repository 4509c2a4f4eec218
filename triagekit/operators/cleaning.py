"""Cleaning operators: cohort selection, age-unit repair, date repair, dispatch times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triagekit import constants as K
from triagekit.functions.dates import hour_of, minutes_between, move_to_year, parse_date, parse_datetime
from triagekit.functions.text import in_list, pad_zip, to_number


def cohort_rules() -> dict:
    """Named cohort rules; a row qualifies when every rule is true (never null)."""
    unknown = list(K.UNKNOWN)
    age = to_number("age")
    return {
        "transfer_is_no": F.coalesce(F.col("transfer") == "No", F.lit(False)),
        "gender_known": F.col("gender").isNotNull()
        & ~in_list("gender", unknown + [K.SELECT_PLACEHOLDER]),
        "age_known": age.isNotNull() & in_list("age_units", K.AGE_UNITS),
        "ed_disposition_known": F.col("ed_disposition").isNotNull()
        & ~in_list("ed_disposition", unknown),
    }


def cohort_filter(rows: DataFrame) -> DataFrame:
    """Distinct incidents with at least one row passing every cohort rule."""
    rules = cohort_rules()
    ok = None
    for r in rules.values():
        ok = r if ok is None else ok & r
    return rows.filter(ok).select("incident_id").distinct()


def cohort_rule_counts(rows: DataFrame) -> DataFrame:
    """Number of rows failing each cohort rule, in one aggregation."""
    rules = cohort_rules()
    wide = rows.agg(*[F.count_if(~r).alias(name) for name, r in rules.items()])
    return wide.unpivot([], list(rules), "rule", "failing_rows")


def repair_age_units(rows: DataFrame) -> DataFrame:
    """Repair Medicare ages recorded in months or days.

    A tuple is suspect when the payer is Medicare and the unit Months or
    Days.  Suspect ages above 10 are years; an incident with a suspect age of
    10 or less (or missing) is dropped whole.
    """
    t = rows.select("incident_id", to_number("age").alias("age"), "age_units", "payer").distinct()
    suspect = F.coalesce(F.col("payer") == "Medicare", F.lit(False)) & in_list("age_units", ("Months", "Days"))
    bad = suspect & ~F.coalesce(F.col("age") > 10, F.lit(False))
    drop = t.groupBy("incident_id").agg(F.bool_or(bad).alias("_drop")).filter("_drop")
    kept = t.join(drop, "incident_id", "left_anti")
    units = F.when(suspect & (F.col("age") > 10), F.lit("Years")).otherwise(F.col("age_units"))
    return kept.select("incident_id", "age", units.alias("age_units"), "payer").distinct()


DATE_COLUMNS = ("incident_id", "incident_date", "admission_date", "ed_discharge_date",
                "discharge_date", "discharge_order_date", "ed_disposition",
                "hospital_disposition", "icu_days")


def parsed_dates(rows: DataFrame) -> DataFrame:
    """Distinct date tuples with parsed ``inc``, ``adm``, ``ed``, ``dis``, ``ord``, ``icu``."""
    t = rows.select(*DATE_COLUMNS).distinct()
    return t.select("*", parse_date("incident_date").alias("inc"),
                    parse_date("admission_date").alias("adm"),
                    parse_date("ed_discharge_date").alias("ed"),
                    parse_date("discharge_date").alias("dis"),
                    parse_date("discharge_order_date").alias("ord"),
                    to_number("icu_days").try_cast("int").alias("icu"))


def _late_rules(adm, ed, icu):
    """Rules A6, A7, A8: (name, condition, discharge, admission)."""
    return [
        ("A6", icu.isNotNull(), F.date_add(adm, icu), adm),
        ("A7", ed >= adm, ed, adm),
        ("A8", F.lit(True), adm, adm),
    ]


def _first_rule(rules, otherwise_dis, otherwise_adm, otherwise_rule):
    dis = adm = rule = None
    for name, cond, d, a in rules:
        c = F.coalesce(cond, F.lit(False))
        if dis is None:
            dis, adm, rule = F.when(c, d), F.when(c, a), F.when(c, F.lit(name))
        else:
            dis, adm, rule = dis.when(c, d), adm.when(c, a), rule.when(c, F.lit(name))
    return dis.otherwise(otherwise_dis), adm.otherwise(otherwise_adm), rule.otherwise(otherwise_rule)


def fill_discharge_date(dates: DataFrame) -> DataFrame:
    """Fill missing discharge dates by ordered rules; adds ``fill_rule``.

    Pass 0 takes the discharge-order date.  Pass A then applies the first
    matching rule A0..A8 (admission before incident, death or transfer in the
    ED, death in hospital with or without intensive-care days, ICU days, ED
    discharge, else the admission date).
    """
    inc, adm, ed, icu = F.col("inc"), F.col("adm"), F.col("ed"), F.col("icu")
    ed_disp, hosp = F.col("ed_disposition"), F.col("hospital_disposition")
    dis0 = F.coalesce(F.col("dis"), F.col("ord"))
    died_ed = ed_disp == K.DIED
    moved_ed = ed_disp == K.TRANSFERRED
    died_hosp = in_list(hosp, K.DIED_IN_HOSPITAL)
    rules = [
        ("A0", adm < inc, inc, inc),
        ("A1", died_ed, adm, adm),
        ("A2", moved_ed & (ed >= adm) & (adm >= inc), ed, adm),
        ("A3", moved_ed & ed.isNull() & (adm >= inc), adm, adm),
        ("A4", died_hosp & (icu >= 0) & (adm >= inc), F.date_add(adm, icu), adm),
        ("A5", died_hosp & (adm >= inc), adm, adm),
    ] + _late_rules(adm, ed, icu)
    dis_a, adm_a, rule_a = _first_rule(rules, None, adm, None)
    zero = F.col("dis").isNull() & F.col("ord").isNotNull()
    need = dis0.isNull()
    return dates.select(
        "*",
        F.when(need, dis_a).otherwise(dis0).alias("discharge_filled"),
        F.when(need, adm_a).otherwise(adm).alias("admission_filled"),
        F.when(need, rule_a).when(zero, F.lit("0")).alias("fill_rule"))


def repair_date_order(filled: DataFrame) -> DataFrame:
    """Repair discharge before admission (pass B), refill what is still missing
    (pass C) and move an admission before the incident to the incident (pass D)."""
    inc, ordd, icu, ed = F.col("inc"), F.col("ord"), F.col("icu"), F.col("ed")
    dis, adm = F.col("discharge_filled"), F.col("admission_filled")
    d = move_to_year(dis, F.year(adm))
    b = dis < adm
    rules = [
        ("B1", d >= adm, d, adm),
        ("B2", d >= inc, d, inc),
        ("B3", (d < inc) & (ordd >= inc), ordd, inc),
        ("B4", d < inc, inc, inc),
    ]
    dis_b, adm_b, rule_b = _first_rule(rules, dis, adm, None)
    out = filled.select("*", F.when(b, dis_b).otherwise(dis).alias("_dis"),
                        F.when(b, adm_b).otherwise(adm).alias("_adm"),
                        F.when(b, rule_b).alias("order_rule"))
    dis2, adm2 = F.col("_dis"), F.col("_adm")
    dis_c, adm_c, rule_c = _first_rule(_late_rules(adm2, ed, icu), dis2, adm2, None)
    out = out.select("*", F.when(dis2.isNull(), dis_c).otherwise(dis2).alias("_dis_c"),
                     F.when(dis2.isNull(), rule_c).alias("refill_rule"))
    dis3 = F.col("_dis_c")
    d_rule = (adm2 <= inc) & (inc <= dis3)
    return out.select(
        *filled.columns, "order_rule", "refill_rule",
        dis3.alias("discharge_repaired"),
        F.when(F.coalesce(d_rule, F.lit(False)), inc).otherwise(adm2).alias("admission_repaired"))


def scene_responses(dispatch: DataFrame, scene_service: str = K.SCENE_SERVICE) -> DataFrame:
    """Scene calls not cancelled, with parsed times, intervals and dispatch hour."""
    d = dispatch.filter((F.col("service_type") == scene_service) & F.col("canceled_at").isNull()).distinct()
    t = d.select("id", "agency", pad_zip("scene_zip").alias("scene_zip"), "destination",
                 parse_datetime("notified_at").alias("notified_at"),
                 parse_datetime("arrived_at").alias("arrived_at"),
                 parse_datetime("left_scene_at").alias("left_scene_at"),
                 parse_datetime("destination_at").alias("destination_at"))
    timed = t.select("*", minutes_between(F.col("notified_at"), F.col("arrived_at")).alias("minutes_to_scene"),
                     minutes_between(F.col("left_scene_at"), F.col("destination_at")).alias("minutes_to_facility"),
                     hour_of(F.col("notified_at")).alias("dispatch_hour"))
    times = ("notified_at", "arrived_at", "left_scene_at", "destination_at")
    return timed.withColumns({c: F.col(c).cast("timestamp") for c in times})
