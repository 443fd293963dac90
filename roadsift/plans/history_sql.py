"""Reference SQL (DuckDB dialect) for the current and as-of accident tables."""

from __future__ import annotations


def _latest(where: str) -> str:
    return f"""
SELECT * EXCLUDE (rn, dr), max(dr) OVER (PARTITION BY Accident_Index)::BIGINT AS deliveries
FROM (SELECT *, row_number() OVER (PARTITION BY Accident_Index ORDER BY loaded_at DESC) AS rn,
                dense_rank() OVER (PARTITION BY Accident_Index ORDER BY loaded_at DESC) AS dr
      FROM accidents WHERE Accident_Index IS NOT NULL {where})
QUALIFY rn = 1
"""


ACCIDENT_CURRENT_UPSERT_SQL = _latest("")
ACCIDENT_STATE_AS_OF_SQL = _latest("AND loaded_at <= TIMESTAMP '2018-01-01 00:00:00'")
