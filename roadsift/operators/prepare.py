"""Feature preparation: label recoding, mode imputation, category collapsing, vector assembly."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The study's category collapsing rules: column -> codes that become 1. Hit-object codes
# include the missing code -1; the other three rules leave -1 alone.
STUDY_COLLAPSE_RULES: dict[str, tuple[int, ...]] = {
    "Hit_Object_off_Carriageway": (-1, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11),
    "Junction_Detail": (1, 2, 3, 4, 5, 6, 7, 8, 9),
    "Junction_Location": (1, 2, 3, 4, 5, 6, 7, 8),
    "Skidding_and_Overturning": (1, 2, 3, 4, 5),
}


def recode_values(df: DataFrame, col: str, mapping: Mapping[int, int],
                  out: str | None = None) -> DataFrame:
    """Map values of ``col`` all at once (one CASE); others and null pass through."""
    expr = None
    for src, dst in mapping.items():
        cond = F.col(col) == F.lit(src)
        expr = F.when(cond, F.lit(dst)) if expr is None else expr.when(cond, F.lit(dst))
    return df.withColumn(out or col, expr.otherwise(F.col(col)))


def impute_mode(df: DataFrame, modes: Mapping[str, int | None], sentinel: int = -1) -> DataFrame:
    """Replace ``sentinel`` by the column's mode; a column without a mode is left unchanged.

    Nulls stay null: a null is not a missing-value code.
    """
    replacements = {
        c: F.when(F.col(c) == F.lit(sentinel), F.lit(m)).otherwise(F.col(c))
        for c, m in modes.items() if m is not None
    }
    return df.withColumns(replacements) if replacements else df


def collapse_categories(df: DataFrame, rules: Mapping[str, Sequence[int]] | None = None,
                        to: int = 1) -> DataFrame:
    """Map each listed code of a column to ``to``; other values and null are unchanged.

    One ``isin`` per column (a hash-set lookup) instead of a chain of OR-ed equalities.
    """
    rules = STUDY_COLLAPSE_RULES if rules is None else rules
    return df.withColumns({
        c: F.when(F.col(c).isin(*codes), F.lit(to)).otherwise(F.col(c))
        for c, codes in rules.items()
    })


def feature_array(cols: Sequence[str]):
    """Column holding the given numeric columns as ``array<double>``, in order."""
    return F.array(*[F.col(c).cast("double") for c in cols])


def assemble_features(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    """Pack numeric columns into an MLlib vector column (a null raises an error)."""
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="error").transform(df)
