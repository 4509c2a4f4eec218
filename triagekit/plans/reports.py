"""Transport utilisation reports over the registry.

Each job takes a Spark session and the folder holding the input tables and
returns a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from triagekit import sqlref as _q
from triagekit.operators import triage
from triagekit.sources.tables import facility_points, registry, rurality, zip_points


def incident_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = registry(spark, tables_dir)
    return triage.incident_frame(rows, zip_points(spark, tables_dir),
                                 facility_points(spark, tables_dir))


def utilization_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Helicopter use against helicopter need, overall, by rurality and by part of day."""
    return triage.utilization_report(incident_frame(spark, tables_dir),
                                     rurality(spark, tables_dir))


def transport_outcome_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transport mode against helicopter need, with empty cells and shares."""
    return triage.transport_outcome_crosstab(incident_frame(spark, tables_dir))


# Reference SQL (DuckDB) restating each report, used by the tests.

_INCIDENT_CTES = f"""
{_q.REG_CTE}, {_q.FAC_CTE}, {_q.OUTCOMES_CTE}, {_q.TRANSPORT_CTE},
inc_day AS (
  SELECT incident_id,
         min({_q.day_part(f"coalesce({_q.hour('notified_time')}, {_q.hour('incident_time')}, {_q.hour('admission_time')})")}) AS day_part
  FROM reg GROUP BY incident_id),
inc_zip AS (SELECT incident_id, min({_q.pad('injury_zip')}) AS scene_zip FROM reg GROUP BY incident_id),
rur AS (SELECT {_q.pad('zip_code')} AS zip, min({_q.blank('rural_ind')}) AS rural
        FROM zip_rurality GROUP BY 1)
"""

UTILIZATION_REPORT_SQL = f"""
WITH {_INCIDENT_CTES},
f AS (
  SELECT m.mode,
         CASE WHEN l.rapid = 'Y' AND NOT l.minutes_known THEN 'unknown' ELSE l.helicopter END AS need,
         rur.rural, d.day_part
  FROM inc_mode m JOIN inc_labels l USING (incident_id) JOIN inc_day d USING (incident_id)
  JOIN inc_zip z USING (incident_id) LEFT JOIN rur ON z.scene_zip = rur.zip
  WHERE m.mode IS NOT NULL)
SELECT CASE WHEN grouping(rural) = 1 AND grouping(day_part) = 1 THEN 'overall'
            WHEN grouping(rural) = 0 THEN 'rural' ELSE 'day_part' END AS grouping,
       rural, day_part, mode, need, count(*) AS n
FROM f GROUP BY GROUPING SETS ((mode, need), (rural, mode, need), (day_part, mode, need))
"""

TRANSPORT_OUTCOME_CROSSTAB_SQL = f"""
WITH {_INCIDENT_CTES},
f AS (SELECT m.mode, l.helicopter FROM inc_mode m JOIN inc_labels l USING (incident_id)
      WHERE m.mode IS NOT NULL),
cells AS (SELECT * FROM (VALUES ('air'), ('ground')) a(mode), (VALUES ('Y'), ('N')) b(helicopter)),
c AS (SELECT mode, helicopter, count(*) AS n FROM f GROUP BY ALL)
SELECT cells.mode, cells.helicopter, coalesce(c.n, 0) AS n,
       coalesce(c.n, 0) / (SELECT count(*) FROM f) AS share
FROM cells LEFT JOIN c USING (mode, helicopter)
"""
