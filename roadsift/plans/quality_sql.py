"""Reference SQL (DuckDB dialect) for the data-quality checks."""

from __future__ import annotations

from roadsift.plans.reports_sql import CURRENT_CTE

_DATE = """coalesce(
  CASE WHEN regexp_full_match(trim(Date), '[0-9]{2}/[0-9]{2}/[0-9]{4}')
       THEN try_strptime(trim(Date), '%d/%m/%Y')::DATE END,
  CASE WHEN regexp_full_match(trim(Date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN try_strptime(trim(Date), '%Y-%m-%d')::DATE END)"""

ORPHAN_VEHICLE_ROWS_SQL = """
SELECT Accident_Index, Vehicle_Reference, count(*)::BIGINT AS rows
FROM vehicles v
WHERE NOT EXISTS (SELECT 1 FROM accidents a WHERE a.Accident_Index = v.Accident_Index)
GROUP BY ALL
"""

ORPHAN_CASUALTY_ROWS_SQL = """
SELECT c.Accident_Index, c.Vehicle_Reference, c.Casualty_Reference,
  CASE WHEN c.Accident_Index IS NULL THEN 'null_key'
       WHEN NOT EXISTS (SELECT 1 FROM accidents a WHERE a.Accident_Index = c.Accident_Index)
         THEN 'no_accident'
       WHEN NOT EXISTS (SELECT 1 FROM vehicles v WHERE v.Accident_Index = c.Accident_Index
                        AND v.Vehicle_Reference = c.Vehicle_Reference) THEN 'no_vehicle'
  END AS reason
FROM casualties c
WHERE reason IS NOT NULL
"""


def _repeats(table: str) -> str:
    return f"""
SELECT '{table}' AS table_name, sum(n)::BIGINT AS rows, count(*)::BIGINT AS distinct_rows,
       sum(n - 1)::BIGINT AS extra_copies, count(*) FILTER (WHERE n > 1)::BIGINT AS repeated_groups
FROM (SELECT *, count(*) AS n FROM {table} GROUP BY ALL)
"""


REPEATED_ROW_REPORT_SQL = " UNION ALL ".join(
    _repeats(t) for t in ("accidents", "vehicles", "casualties"))

DECLARED_COUNT_MISMATCH_SQL = f"""
WITH {CURRENT_CTE},
vr AS (SELECT Accident_Index, count(DISTINCT Vehicle_Reference) AS n FROM vehicles GROUP BY 1),
cr AS (SELECT Accident_Index, count(DISTINCT Casualty_Reference) AS n FROM casualties GROUP BY 1),
j AS (SELECT c.Accident_Index, c.Number_of_Vehicles AS declared_vehicles,
             coalesce(vr.n, 0)::BIGINT AS vehicle_refs,
             c.Number_of_Casualties AS declared_casualties,
             coalesce(cr.n, 0)::BIGINT AS casualty_refs
      FROM current c LEFT JOIN vr USING (Accident_Index) LEFT JOIN cr USING (Accident_Index))
SELECT * FROM j
WHERE declared_vehicles IS DISTINCT FROM vehicle_refs
   OR declared_casualties IS DISTINCT FROM casualty_refs
"""

SEVERITY_CASUALTY_MISMATCH_SQL = f"""
WITH {CURRENT_CTE},
g AS (SELECT Accident_Index, min(Casualty_Severity) AS gravest, count(*) AS casualty_rows
      FROM casualties WHERE Accident_Index IS NOT NULL GROUP BY 1)
SELECT c.Accident_Index, c.Accident_Severity, g.gravest, g.casualty_rows::BIGINT AS casualty_rows
FROM current c JOIN g USING (Accident_Index)
WHERE c.Accident_Severity IS NOT NULL AND c.Accident_Severity IS DISTINCT FROM g.gravest
"""


def _keys(table: str) -> str:
    return f"""
SELECT '{table}' AS table_name, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE Accident_Index IS NULL)::BIGINT AS null_keys,
  count(*) FILTER (WHERE Accident_Index IS NOT NULL AND NOT regexp_full_match(
      Accident_Index, '[0-9]{{4}}[0-9]{{2}}[A-Z0-9]{{2}}[0-9]{{8}}'))::BIGINT AS malformed_keys
FROM {table}
"""


ACCIDENT_KEY_FORMAT_CHECK_SQL = " UNION ALL ".join(
    _keys(t) for t in ("accidents", "vehicles", "casualties"))

HOT_ACCIDENT_KEYS_SQL = """
WITH c AS (SELECT Accident_Index, count(*) AS n FROM vehicles
           WHERE Accident_Index IS NOT NULL GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY n DESC, Accident_Index ASC) AS rank FROM c)
SELECT rank::INTEGER AS rank, Accident_Index, n::BIGINT AS vehicle_rows,
       n / (SELECT count(*) FROM vehicles) AS share
FROM r WHERE rank <= 10
"""

_INCOMPLETE = " OR ".join(
    f"coalesce({c} = -1, false)" for c in (
        "Number_of_Vehicles", "Number_of_Casualties", "First_Road_Class", "Speed_limit",
        "Junction_Detail", "Light_Conditions", "Urban_or_Rural_Area",
        "Did_Police_Officer_Attend_Scene_of_Accident"))

SENTINEL_RATE_BY_FORCE_SQL = f"""
SELECT Police_Force, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE {_INCOMPLETE})::BIGINT AS incomplete_rows,
       count(*) FILTER (WHERE {_INCOMPLETE}) / count(*) AS share
FROM accidents GROUP BY 1
"""

_HOUR_OK = """regexp_full_match(Time, '[0-9]{1,2}:[0-9]{2}')
  AND split_part(Time, ':', 1)::INTEGER BETWEEN 0 AND 23
  AND split_part(Time, ':', 2)::INTEGER BETWEEN 0 AND 59"""

ACCIDENT_TIMESTAMP_NORMALIZATION_SQL = f"""
WITH d AS (SELECT *, {_DATE} AS accident_date FROM accidents)
SELECT Accident_Index, loaded_at, accident_date,
  CASE WHEN accident_date IS NOT NULL AND Time IS NOT NULL AND {_HOUR_OK}
       THEN accident_date::TIMESTAMP
            + to_hours(split_part(Time, ':', 1)::INTEGER)
            + to_minutes(split_part(Time, ':', 2)::INTEGER) END AS accident_at,
  CASE WHEN accident_date IS NOT NULL
       THEN coalesce(Day_of_Week = dayofweek(accident_date) + 1, false) END AS weekday_ok
FROM d
"""

LATE_DELIVERY_REPORT_SQL = f"""
WITH a AS (SELECT DISTINCT * FROM accidents), d AS (SELECT *, {_DATE} AS dd FROM a)
SELECT strftime(dd, '%Y-%m') AS month, count(*)::BIGINT AS deliveries,
       count(*) FILTER (WHERE loaded_at > dd::TIMESTAMP + INTERVAL 30 DAY)::BIGINT AS late,
       count(*) FILTER (WHERE loaded_at > dd::TIMESTAMP + INTERVAL 30 DAY) / count(*) AS late_share
FROM d WHERE dd IS NOT NULL GROUP BY 1
"""
