"""Reference SQL (DuckDB dialect) for the jobs on what stands out."""

from __future__ import annotations

from itertools import combinations

from roadsift.plans.reports_sql import CURRENT_CTE

AUTHORITY_EXCESS_FATALITIES_SQL = f"""
WITH {CURRENT_CTE},
rated AS (
  SELECT upper(regexp_replace(Local_Authority_Highway, '^\\s+|\\s+$', '', 'g')) AS authority,
         (Accident_Severity = 1)::INTEGER AS fatal, avg((Accident_Severity = 1)::INTEGER) OVER (
           PARTITION BY Speed_limit, Light_Conditions, Urban_or_Rural_Area, First_Road_Class) AS p
  FROM current WHERE Accident_Severity IS NOT NULL)
SELECT authority, count(*)::BIGINT AS accidents, sum(fatal)::BIGINT AS fatal, sum(p) AS expected,
       CASE WHEN sum(p) > 0 THEN sum(fatal) / sum(p) END AS ratio,
       CASE WHEN sum(p * (1 - p)) > 0 THEN round((sum(fatal) - sum(p)) / sqrt(sum(p * (1 - p))), 6) END AS z
FROM rated GROUP BY authority
"""

_CODES = ("First_Road_Class", "Junction_Control", "Junction_Detail", "Light_Conditions",
          "Road_Surface_Conditions", "Road_Type", "Second_Road_Class", "Speed_limit",
          "Urban_or_Rural_Area", "Weather_Conditions")

_EVERY_PAIR = " UNION ALL ".join(
    f"SELECT Accident_Index, '{a}' AS field_a, '{b}' AS field_b, count(*) OVER (PARTITION BY {a}, {b}) AS seen, "
    f"count(*) OVER (PARTITION BY {a}) * count(*) OVER (PARTITION BY {b}) / count(*) OVER () AS expected "
    "FROM current" for a, b in combinations(_CODES, 2))

UNUSUAL_ACCIDENT_RECORDS_SQL = f"""
WITH {CURRENT_CTE}, pairs AS ({_EVERY_PAIR}),
close AS (SELECT *, seen / expected AS lift FROM pairs
          QUALIFY lift <= min(lift) OVER (PARTITION BY Accident_Index) + 1e-9)
SELECT Accident_Index, field_a, field_b, seen::BIGINT AS seen, expected, lift FROM close
QUALIFY row_number() OVER (PARTITION BY Accident_Index ORDER BY field_a, field_b) = 1
"""
