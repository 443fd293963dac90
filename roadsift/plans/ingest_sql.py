"""Reference SQL (DuckDB dialect) for the ingest row counts."""

from __future__ import annotations


def _counts(table: str, extra: str) -> str:
    bad = (f"Accident_Index IS NULL OR trim(regexp_replace(Accident_Index, '\\s', ' ', 'g')) = ''"
           f"{extra}")
    return f"""
SELECT '{table}' AS table_name, count(*)::BIGINT AS rows_read,
       count(*) FILTER (WHERE NOT ({bad}))::BIGINT AS rows_written,
       count(*) FILTER (WHERE {bad})::BIGINT AS rows_quarantined
FROM {table}
"""


INGEST_ACCIDENT_EXPORTS_SQL = " UNION ALL ".join([
    _counts("accidents", ""),
    _counts("vehicles", " OR Vehicle_Reference IS NULL"),
    _counts("casualties", " OR Vehicle_Reference IS NULL"),
])
