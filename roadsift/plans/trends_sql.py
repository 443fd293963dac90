"""Reference SQL (DuckDB dialect) for the jobs on delivery times."""

from __future__ import annotations

from roadsift.plans.reports_sql import DATE
from roadsift.plans.study_sql import FEATURE_LIST, MERGED_ROWS_DEDUPLICATED_SQL

# Months are numbered; 24216 is January 2018. Every delay up to the greatest one gets its factor.
MONTHLY_ACCIDENTS_NOWCAST_SQL = f"""
WITH first AS (
  SELECT Accident_Index, loaded_at, {DATE} AS day FROM accidents WHERE Accident_Index IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY Accident_Index ORDER BY loaded_at) = 1),
late AS (
  SELECT year(day) * 12 + month(day) - 1 AS m,
         greatest(0, year(loaded_at) * 12 + month(loaded_at) - year(day) * 12 - month(day)) AS d
  FROM first WHERE day IS NOT NULL),
delays AS (SELECT unnest(range(0, (SELECT max(d) + 1 FROM late))) AS d),
known AS (SELECT delays.d, late.m, count(*) FILTER (WHERE late.d <= delays.d) AS c,
                 count(*) FILTER (WHERE late.d <= delays.d + 1) AS next
          FROM delays, late WHERE m + delays.d + 1 < 24216 GROUP BY ALL),
factors AS (SELECT d, CASE WHEN sum(c) > 0 THEN sum(next) / sum(c) ELSE 1 END AS f FROM known GROUP BY d),
months AS (SELECT m, count(*) FILTER (WHERE m + d < 24216) AS reported, count(*) AS final
           FROM late WHERE m < 24216 GROUP BY m)
SELECT printf('%04d-%02d', m // 12, m % 12 + 1) AS month, reported::BIGINT AS reported,
       reported * coalesce((SELECT product(f) FROM factors WHERE d >= 24215 - m), 1) AS expected,
       final::BIGINT AS final
FROM months WHERE reported > 0
"""

FEATURE_DRIFT_BY_MONTH_SQL = f"""
WITH merged AS ({MERGED_ROWS_DEDUPLICATED_SQL}),
long AS (
  SELECT CASE WHEN loaded_at < TIMESTAMP '2017-01-01' THEN 'base' ELSE strftime(loaded_at, '%Y-%m') END AS month,
         feature, nullif(value, -999) AS value
  FROM (UNPIVOT (SELECT loaded_at, {", ".join(f"coalesce({f.strip()}, -999) AS {f.strip()}"
                                              for f in FEATURE_LIST.split(","))} FROM merged)
        ON {FEATURE_LIST} INTO NAME feature VALUE value)),
counts AS (SELECT month, feature, value, count(*) AS n FROM long GROUP BY ALL),
shares AS (SELECT *, n / sum(n) OVER (PARTITION BY month, feature) AS share FROM counts),
months AS (SELECT month, feature, sum(n) AS n FROM shares WHERE month <> 'base' GROUP BY ALL),
all_values AS (
  SELECT m.month, m.feature, m.n AS total, v.value, coalesce(s.n, 0) AS n, coalesce(s.share, 0) AS p,
         coalesce(b.share, 0) AS q
  FROM months m JOIN (SELECT DISTINCT feature, value FROM shares) v USING (feature)
  LEFT JOIN shares s ON s.month = m.month AND s.feature = m.feature AND s.value IS NOT DISTINCT FROM v.value
  LEFT JOIN shares b ON b.month = 'base' AND b.feature = m.feature AND b.value IS NOT DISTINCT FROM v.value)
SELECT month, feature, any_value(total)::BIGINT AS rows,
       coalesce(sum(n) FILTER (WHERE q = 0), 0)::BIGINT AS new_rows,
       sum(CASE WHEN p > 0 THEN p * log2(2 * p / (p + q)) ELSE 0 END
           + CASE WHEN q > 0 THEN q * log2(2 * q / (p + q)) ELSE 0 END) / 2 AS divergence
FROM all_values WHERE EXISTS (FROM shares WHERE month = 'base') GROUP BY month, feature
"""
