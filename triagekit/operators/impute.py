"""Mode-based imputation of scene ZIP, ambulance agency and receiving facility.

A mode counts distinct (incident, location) tuples.  Tuples with the same
four location values behave identically in every step, so the steps run on
the table of distinct location combinations, each carrying its tuple count
as a weight.  That table is far smaller than the incidents; each step's
result is stored to keep the plan flat, and the filled values are joined
back to the incident tuples once, null-safely, at the end.

Mode tables have one row per ZIP, agency, facility or county.  They are stored
before they are joined, so the planner sees their real size and leaves the
combinations where they lie while the modes are small enough to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triagekit.functions.text import pad_zip
from triagekit.operators.aggregate import group_mode
from triagekit.operators.relational import null_safe_join
from triagekit.session import materialize

LOCATION = ("injury_zip", "agency", "facility", "county")

#: Cascade steps (target, group): groups use the recorded columns.
CASCADE_STEPS = (
    ("zip_imp", "facility"), ("zip_imp", "agency"), ("zip_imp", "county"),
    ("ems_imp", "injury_zip"), ("ems_imp", "facility"),
    ("facility_imp", "injury_zip"), ("facility_imp", "agency"),
)

#: In-place steps (target, group): groups use the values filled so far.
_ROUND = (
    ("injury_zip", "facility"), ("injury_zip", "agency"), ("injury_zip", "county"),
    ("agency", "injury_zip"), ("agency", "facility"),
    ("facility", "injury_zip"), ("facility", "agency"),
)
ITERATIVE_STEPS = _ROUND + _ROUND + (("agency", "county"), ("facility", "county"))

#: Donor steps (target, looked up by, donor value column, donor group column).
DISPATCH_STEPS = (
    ("zip_imp", "ems_imp", "zip", "agency"),
    ("zip_imp", "facility_imp", "zip", "destination"),
    ("ems_imp", "zip_imp", "agency", "zip"),
    ("ems_imp", "facility_imp", "agency", "destination"),
    ("facility_imp", "zip_imp", "destination", "zip"),
    ("facility_imp", "ems_imp", "destination", "agency"),
)


def location_tuples(rows: DataFrame) -> DataFrame:
    """Distinct (incident_id, injury_zip, agency, facility, county); county
    ``Not Applicable`` counts as missing."""
    county = F.when(F.col("county") != "Not Applicable", F.col("county"))
    return rows.select("incident_id", "injury_zip", "agency", "facility",
                       county.alias("county")).distinct()


def weighted_locations(tuples: DataFrame) -> DataFrame:
    """Distinct location combinations with ``w``, the number of tuples of each."""
    return tuples.groupBy(*LOCATION).agg(F.count(F.lit(1)).alias("w"))


def fill_by_mode(df: DataFrame, target: str, by: str, weight: str | None = "w",
                 checkpoint: bool = False) -> DataFrame:
    """Fill nulls of ``target`` with the weighted mode of ``target`` among rows
    with the same non-null ``by``; a group without values leaves the null."""
    modes = group_mode(df, by, target, weight=weight, out="_mode", count_out="_mode_n").select(by, "_mode")
    if checkpoint:
        modes = materialize(modes)
    return (df.join(modes, [by], "left")
              .withColumn(target, F.coalesce(F.col(target), F.col("_mode")))
              .drop("_mode"))


def _fold(w: DataFrame, steps, checkpoint: bool) -> DataFrame:
    if checkpoint:
        w = materialize(w)
    for target, by in steps:
        w = fill_by_mode(w, target, by, checkpoint=checkpoint)
        if checkpoint:
            w = materialize(w)
    return w


def cascade_weighted(tuples: DataFrame, checkpoint: bool = True) -> DataFrame:
    """The seven cascade steps on weighted location combinations."""
    w = weighted_locations(tuples).select(
        *LOCATION, "w", F.col("injury_zip").alias("zip_imp"), F.col("agency").alias("ems_imp"),
        F.col("facility").alias("facility_imp"))
    return _fold(w, CASCADE_STEPS, checkpoint)


def impute_location_cascade(tuples: DataFrame, checkpoint: bool = True) -> DataFrame:
    """Fill ``zip_imp``, ``ems_imp`` and ``facility_imp`` by seven ordered mode lookups
    grouped on the recorded values; filled values count in later modes."""
    if checkpoint:
        tuples = materialize(tuples)
    filled = cascade_weighted(tuples, checkpoint).drop("w")
    return null_safe_join(tuples, filled, LOCATION, "left")


def impute_location_iterative(tuples: DataFrame, checkpoint: bool = True) -> DataFrame:
    """Fill ZIP, agency and facility in place by sixteen ordered mode lookups,
    each grouped on the values filled so far."""
    if checkpoint:
        tuples = materialize(tuples)
    w = weighted_locations(tuples)
    w = w.select(*[F.col(c).alias(f"_orig_{c}") for c in LOCATION], *LOCATION, "w")
    w = _fold(w, ITERATIVE_STEPS, checkpoint)
    key = w.select(*[F.col(f"_orig_{c}").alias(c) for c in LOCATION],
                   *[F.col(c).alias(f"_new_{c}") for c in LOCATION])
    out = null_safe_join(tuples, key, LOCATION, "left")
    return out.select("incident_id", *[F.col(f"_new_{c}").alias(c) for c in LOCATION])


def dispatch_donors(dispatch: DataFrame, scene_service: str) -> DataFrame:
    """Distinct scene-response records as donors: ``zip``, ``agency``, ``destination``."""
    d = dispatch.filter(F.col("service_type") == scene_service).distinct()
    return d.select(pad_zip("scene_zip").alias("zip"), "agency", "destination")


def fill_from_donors(df: DataFrame, donors: DataFrame, steps=DISPATCH_STEPS,
                     broadcast=None, checkpoint: bool = False) -> DataFrame:
    """Fill remaining nulls from modes observed in a donor table.

    Equal donors are counted once, for all steps.  ``broadcast`` (optional)
    wraps each donor-mode table, e.g. a size-checked broadcast; the mode tables
    are bounded by the donors' distinct values.
    """
    counted = donors.groupBy(*donors.columns).agg(F.count(F.lit(1)).alias("w"))
    if checkpoint:
        counted = materialize(counted)
    for target, lookup, value, by in steps:
        modes = group_mode(counted, by, value, weight="w", out="_mode", count_out="_n").select(
            F.col(by).alias("_key"), "_mode")
        if checkpoint:
            modes = materialize(modes)
        if broadcast is not None:
            modes = broadcast(modes)
        df = (df.join(modes, F.col(lookup) == F.col("_key"), "left")
                .withColumn(target, F.coalesce(F.col(target), F.col("_mode")))
                .drop("_key", "_mode"))
    return df


def impute_location_from_dispatch(tuples: DataFrame, donors: DataFrame,
                                  checkpoint: bool = True, broadcast=None) -> DataFrame:
    """The cascade, then the six donor steps, on weighted combinations; joined back once."""
    if checkpoint:
        tuples = materialize(tuples)
    w = cascade_weighted(tuples, checkpoint)
    w = fill_from_donors(w, donors, broadcast=broadcast, checkpoint=checkpoint).drop("w")
    return null_safe_join(tuples, w, LOCATION, "left")


def apply_patches(tuples: DataFrame, patches: DataFrame, fields=LOCATION) -> tuple[DataFrame, DataFrame]:
    """Apply hand corrections to location fields; returns (patched tuples, set-aside ids).

    Per incident and field the latest patch counts (ties: the greatest
    non-null value); a null value changes nothing.  Incidents with any
    set-aside patch are removed.  Patches of unknown incidents are ignored.
    """
    per = patches.groupBy("incident_id").agg(
        F.bool_or("set_aside").alias("_aside"),
        *[F.max_by(F.when(F.col("field") == f, F.col("value")),
                   F.when(F.col("field") == f, F.struct("entered_at", "value"))).alias(f"_p_{f}")
          for f in fields])
    j = tuples.join(per, "incident_id", "left")
    kept = j.filter(~F.coalesce(F.col("_aside"), F.lit(False))).select(
        "incident_id", *[F.coalesce(F.col(f"_p_{f}"), F.col(f)).alias(f) if f in fields else F.col(f)
                         for f in tuples.columns if f != "incident_id"]).distinct()
    aside = (per.filter(F.col("_aside")).select("incident_id")
                .join(tuples.select("incident_id").distinct(), "incident_id", "left_semi"))
    return kept, aside
