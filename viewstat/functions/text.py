"""Text canonicalisation used to find variant spellings of codes."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import types as T
from pyspark.sql.pandas.functions import pandas_udf


def canonical_code_text(value: str | None) -> str | None:
    """Unicode compatibility normalisation (NFKC), outer white space removed, upper case."""
    if value is None:
        return None
    return unicodedata.normalize("NFKC", value).strip().upper()


@pandas_udf(T.StringType())
def canonical_code(values: pd.Series) -> pd.Series:
    """Vectorised :func:`canonical_code_text` over an Arrow batch."""
    return values.map(canonical_code_text, na_action="ignore")



