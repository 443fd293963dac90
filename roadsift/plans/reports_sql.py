"""Reference SQL (DuckDB dialect) for the descriptive reports."""

from __future__ import annotations

CURRENT_CTE = """
current AS (
  SELECT * EXCLUDE (rn, dr), max(dr) OVER (PARTITION BY Accident_Index) AS deliveries FROM (
    SELECT *, row_number() OVER (PARTITION BY Accident_Index ORDER BY loaded_at DESC) AS rn,
              dense_rank() OVER (PARTITION BY Accident_Index ORDER BY loaded_at DESC) AS dr
    FROM accidents WHERE Accident_Index IS NOT NULL)
  QUALIFY rn = 1)
"""

_FATAL = "CASE WHEN Accident_Severity = 1 THEN 1 ELSE 0 END"
DATE = """coalesce(
  CASE WHEN regexp_full_match(trim(Date), '[0-9]{2}/[0-9]{2}/[0-9]{4}')
       THEN try_strptime(trim(Date), '%d/%m/%Y')::DATE END,
  CASE WHEN regexp_full_match(trim(Date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN try_strptime(trim(Date), '%Y-%m-%d')::DATE END)"""
_HOUR = """CASE WHEN regexp_full_match(Time, '[0-9]{1,2}:[0-9]{2}')
  AND split_part(Time, ':', 1)::INTEGER BETWEEN 0 AND 23
  AND split_part(Time, ':', 2)::INTEGER BETWEEN 0 AND 59
  THEN split_part(Time, ':', 1)::INTEGER END"""


def _rates(group: str, source: str = "current") -> str:
    return f"""
WITH {CURRENT_CTE}
SELECT {group}, count(*)::BIGINT AS accidents, sum({_FATAL})::BIGINT AS fatal,
       sum({_FATAL}) / count(*) AS fatal_share
FROM {source} GROUP BY ALL
"""


FATALITY_RATE_BY_SPEED_LIMIT_SQL = _rates("Speed_limit")
FATALITY_RATE_BY_LIGHT_AND_AREA_SQL = _rates("Light_Conditions, Urban_or_Rural_Area")
FATALITY_RATE_BY_HIGHWAY_AUTHORITY_SQL = _rates(
    "upper(regexp_replace(Local_Authority_Highway, '^\\s+|\\s+$', '', 'g')) AS authority")
HOURLY_ACCIDENT_PROFILE_SQL = _rates(f"{_HOUR} AS hour")

MONTHLY_SEVERITY_TREND_SQL = f"""
WITH {CURRENT_CTE}, dated AS (SELECT *, {DATE} AS d FROM current)
SELECT strftime(d, '%Y-%m') AS month, Accident_Severity, count(*)::BIGINT AS accidents
FROM dated WHERE d IS NOT NULL GROUP BY ALL
"""


def _vehicle_rates(group: str) -> str:
    return f"""
WITH {CURRENT_CTE}, v AS (SELECT DISTINCT * FROM vehicles)
SELECT {group}, count(*)::BIGINT AS vehicles, sum({_FATAL})::BIGINT AS fatal_vehicles,
       sum({_FATAL}) / count(*) AS fatal_share
FROM v JOIN current c ON c.Accident_Index = v.Accident_Index GROUP BY ALL
"""


DRIVER_AGE_BAND_FATALITY_SQL = _vehicle_rates("Age_Band_of_Driver")
VEHICLE_TYPE_FATALITY_SQL = _vehicle_rates("Vehicle_Type, Skidding_and_Overturning")

_CODED = ("Light_Conditions", "Urban_or_Rural_Area",
          "Did_Police_Officer_Attend_Scene_of_Accident", "First_Road_Class", "Junction_Detail",
          "Road_Type", "Weather_Conditions", "Road_Surface_Conditions")

CODED_CLASS_DISTRIBUTION_SQL = f"""
WITH {CURRENT_CTE},
long AS ({" UNION ALL ".join(
    f"SELECT '{c}' AS field_name, {c} AS code, {_FATAL} AS fatal FROM current" for c in _CODED)}),
counts AS (SELECT field_name, code, count(*) AS accidents, sum(fatal) AS fatal
           FROM long GROUP BY ALL),
labels AS (SELECT DISTINCT ON (field_name, code) * FROM code_labels)
SELECT c.field_name, c.code::INTEGER AS code, l.label, c.accidents::BIGINT AS accidents,
       c.fatal::BIGINT AS fatal, c.fatal / c.accidents AS fatal_share
FROM counts c LEFT JOIN labels l ON l.field_name = c.field_name AND l.code = c.code
"""

CASUALTY_SEVERITY_BY_CLASS_SQL = """
WITH c AS (SELECT DISTINCT * FROM casualties)
SELECT Casualty_Class, count(*)::BIGINT AS casualties,
       count(*) FILTER (WHERE Casualty_Severity = 1)::BIGINT AS fatal,
       count(*) FILTER (WHERE Casualty_Severity = 2)::BIGINT AS serious,
       count(*) FILTER (WHERE Casualty_Severity = 3)::BIGINT AS slight,
       count(*) FILTER (WHERE Casualty_Severity = 1) / count(*) AS fatal_share
FROM c GROUP BY ALL
"""
