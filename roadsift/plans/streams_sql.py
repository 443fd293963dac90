"""Reference SQL (DuckDB dialect) for the final results of the streaming jobs."""

from __future__ import annotations

from roadsift.plans.history_sql import ACCIDENT_CURRENT_UPSERT_SQL
from roadsift.plans.reports_sql import CURRENT_CTE

_DATE = """coalesce(
  CASE WHEN regexp_full_match(trim(Date), '[0-9]{2}/[0-9]{2}/[0-9]{4}')
       THEN try_strptime(trim(Date), '%d/%m/%Y')::DATE END,
  CASE WHEN regexp_full_match(trim(Date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN try_strptime(trim(Date), '%Y-%m-%d')::DATE END)"""

ACCIDENT_INCREMENTAL_RESTART_SQL = ACCIDENT_CURRENT_UPSERT_SQL

STREAM_ACCIDENT_DEDUP_SQL = "SELECT DISTINCT * FROM accidents"

STREAM_REVISED_ACCIDENTS_SQL = """
WITH d AS (SELECT DISTINCT Accident_Index, loaded_at, Accident_Severity FROM accidents
           WHERE Accident_Index IS NOT NULL)
SELECT Accident_Index, count(*)::BIGINT AS deliveries, min(loaded_at) AS first_loaded_at,
       max(loaded_at) AS last_loaded_at,
       (list(Accident_Severity ORDER BY loaded_at ASC))[1] AS first_severity,
       (list(Accident_Severity ORDER BY loaded_at DESC))[1] AS last_severity
FROM d GROUP BY 1 HAVING count(*) >= 2
"""

STREAM_DAILY_SEVERITY_COUNTS_SQL = f"""
WITH d AS (SELECT *, {_DATE} AS accident_date FROM accidents),
ok AS (SELECT * FROM d WHERE Accident_Index IS NOT NULL AND accident_date IS NOT NULL
       AND loaded_at <= accident_date::TIMESTAMP + INTERVAL 30 DAY),
latest AS (SELECT * FROM ok QUALIFY row_number() OVER (PARTITION BY Accident_Index
                                                       ORDER BY loaded_at DESC) = 1)
SELECT accident_date, Accident_Severity, count(*)::BIGINT AS accidents FROM latest GROUP BY ALL
"""

STREAM_NEW_FATAL_ACCIDENTS_SQL = """
WITH d AS (SELECT DISTINCT Accident_Index, loaded_at, Accident_Severity FROM accidents
           WHERE Accident_Index IS NOT NULL),
f AS (SELECT Accident_Index, min(loaded_at) AS fatal_loaded_at FROM d
      WHERE Accident_Severity = 1 GROUP BY 1)
SELECT f.Accident_Index, f.fatal_loaded_at,
       (SELECT count(DISTINCT loaded_at) FROM d WHERE d.Accident_Index = f.Accident_Index
          AND d.loaded_at < f.fatal_loaded_at)::BIGINT AS earlier_deliveries
FROM f
"""

STREAM_CASUALTY_ENRICHMENT_SQL = f"""
WITH {CURRENT_CTE}
SELECT c.Accident_Index, c.Vehicle_Reference, c.Casualty_Reference, c.Casualty_Severity,
       a.Accident_Severity, a.Speed_limit, a.Urban_or_Rural_Area
FROM casualties c JOIN current a ON a.Accident_Index = c.Accident_Index
"""
