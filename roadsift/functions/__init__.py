"""Column expressions shared by the operators and jobs (all JVM-side built-ins)."""

from roadsift.functions.columns import (
    accident_date,
    accident_timestamp,
    fatal_flag,
    hour_of_day,
    is_well_formed_key,
    keyed_uniform,
    normalise_code_text,
    safe_ratio,
    severity_label,
)

__all__ = [
    "accident_date",
    "accident_timestamp",
    "fatal_flag",
    "hour_of_day",
    "is_well_formed_key",
    "keyed_uniform",
    "normalise_code_text",
    "safe_ratio",
    "severity_label",
]
