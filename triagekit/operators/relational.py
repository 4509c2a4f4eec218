"""Relational operators: de-duplication, keyed replacement, joins and unions.

All are ``DataFrame -> DataFrame`` functions over named columns, usable with
``df.transform``.  Joins leave the algorithm to Catalyst and adaptive
execution unless a side is a lookup of checked size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triagekit.functions.text import trimmed


def distinct_rows(df: DataFrame, subset=None) -> DataFrame:
    """Remove duplicate rows (nulls compare equal); ``subset`` limits the key."""
    return df.dropDuplicates(list(subset)) if subset else df.distinct()


def duplicate_keys(df: DataFrame, keys, count_col: str = "dupe_count") -> DataFrame:
    """Rows whose key occurs on more than one row, with the number of such rows."""
    keys = list(keys)
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col)).filter(F.col(count_col) > 1)
    return df.join(counts, keys, "inner")


def dedup_prefer_non_null(df: DataFrame, keys, prefer: str) -> DataFrame:
    """For a repeated key keep the rows where ``prefer`` is set; if none is, keep all.

    A key with a single row keeps it.  Implemented as one aggregation of
    per-key counts joined back, so a hot key is reduced map-side rather than
    gathered into one window partition.
    """
    keys = list(keys)
    stats = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.count(prefer).alias("_set"))
    return (df.join(stats, keys, "inner")
              .filter((F.col("_n") == 1) | (F.col("_set") == 0) | F.col(prefer).isNotNull())
              .drop("_n", "_set"))


def first_row_per_group(df: DataFrame, keys, order) -> DataFrame:
    """First row of each group under ``order``, nulls last (give a full tie-break).

    ``order`` is a list of ``(column name, ascending)`` pairs; descending keys
    must be numeric.  Written as a ``min_by`` aggregation, so a hot key is
    reduced map-side instead of being sorted whole in one window partition.
    """
    keys = list(keys)
    parts = []
    for i, (c, asc) in enumerate(order):
        parts.append(F.col(c).isNull().alias(f"_z{i}"))
        parts.append((F.col(c) if asc else -F.col(c)).alias(f"_o{i}"))
    others = [c for c in df.columns if c not in keys]
    best = F.min_by(F.struct(*[F.col(c) for c in others]), F.struct(*parts))
    return df.groupBy(*keys).agg(best.alias("_b")).select(*keys, *[F.col(f"_b.{c}").alias(c) for c in others])


def first_row_per_group_window(df: DataFrame, keys, order: list[Column]) -> DataFrame:
    """Window form of :func:`first_row_per_group` for keys known to be small groups."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def upsert_by_key(df: DataFrame, fixes: DataFrame, keys) -> DataFrame:
    """Replace every row of a key that has corrected rows by those rows."""
    keys = list(keys)
    kept = df.join(fixes.select(*keys).distinct(), keys, "left_anti")
    return kept.unionByName(fixes.select(*df.columns))


def anti_join(df: DataFrame, other: DataFrame, keys) -> DataFrame:
    """Rows of ``df`` whose key does not occur in ``other``."""
    return df.join(other, list(keys), "left_anti")


def null_safe_join(left: DataFrame, right: DataFrame, keys, how: str = "left") -> DataFrame:
    """Equi-join on several keys in which null matches null."""
    keys = list(keys)
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys])
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def join_with_suffixes(left: DataFrame, right: DataFrame, keys, how: str = "left",
                       suffixes=("_x", "_y")) -> DataFrame:
    """Join on equal keys; other columns present on both sides get suffixes."""
    keys = list(keys)
    clash = (set(left.columns) & set(right.columns)) - set(keys)
    lsel = [F.col(c).alias(c + suffixes[0]) if c in clash else F.col(c) for c in left.columns]
    rsel = [F.col(c).alias(c + suffixes[1]) if c in clash else F.col(c) for c in right.columns]
    return left.select(*lsel).join(right.select(*rsel), keys, how)


def lookup_join(df: DataFrame, lookup: DataFrame, left_key: Column, right_key: str,
                prefix: str, how: str = "left") -> DataFrame:
    """Enrich by a lookup under a role prefix, so one lookup can serve several roles."""
    renamed = lookup.select(*[F.col(c).alias(f"{prefix}{c}") for c in lookup.columns])
    return df.join(renamed, left_key == renamed[f"{prefix}{right_key}"], how)


def union_by_name(*frames: DataFrame, allow_missing: bool = False) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=allow_missing), frames)


def union_by_position(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Append tables whose columns carry other names, by position."""
    return reduce(lambda a, b: a.union(b.toDF(*first.columns)), others, first)


def explode_list(df: DataFrame, keys, list_col: str, out_col: str, sep: str = ",") -> DataFrame:
    """One row per distinct (key, trimmed non-empty piece) of a delimited list."""
    piece = F.explode(F.split(F.col(list_col), sep))
    return (df.select(*keys, piece.alias("_p"))
              .select(*keys, trimmed(F.col("_p")).alias(out_col))
              .filter(F.col(out_col) != "")
              .distinct())


def unpivot(df: DataFrame, ids, values, variable: str = "variable", value: str = "value",
            cast: str | None = None) -> DataFrame:
    """Wide columns to (variable, value) rows."""
    cols = [F.col(v).cast(cast).alias(v) if cast else F.col(v) for v in values]
    return (df.select(*ids, *cols)
              .unpivot(list(ids), list(values), variable, value))
