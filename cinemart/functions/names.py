"""Names reduced to what people type."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def simplified(name: str | None) -> str | None:
    """The name in compatibility form without accents, in lower case, with single spaces; null if nothing is left."""
    if name is None:
        return None
    letters = (c for c in unicodedata.normalize("NFKD", name) if unicodedata.category(c) != "Mn")
    return " ".join("".join(letters).lower().split()) or None


@F.pandas_udf(StringType())
def simplified_name(names: pd.Series) -> pd.Series:
    """``simplified`` for a column. Spark has no function for Unicode decomposition."""
    return names.map(simplified)
