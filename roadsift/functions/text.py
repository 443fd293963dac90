"""Text normalisation that Spark's built-ins cannot express (Unicode normal forms)."""

from __future__ import annotations

import re
import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Ship this small module to Python workers by value, so the UDF runs even where the package
# itself is not installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SPACES = re.compile(r"\s+")


def normalise_make_text(value: str | None) -> str | None:
    """NFC form, outer white space removed, inner runs made one space, full upper-casing.

    Accents are kept (É and E differ); null or blank text gives None.
    """
    if value is None:
        return None
    text = _SPACES.sub(" ", unicodedata.normalize("NFC", value).strip())
    return text.upper() if text else None


@F.pandas_udf(StringType())
def normalise_make(values: pd.Series) -> pd.Series:
    """Vectorised :func:`normalise_make_text` (Arrow batches, not row-at-a-time)."""
    return values.map(normalise_make_text, na_action="ignore").astype(object).where(
        values.notna(), None)
