"""Text normalisation.

Spark has no built-in Unicode normalisation, so composition runs in an
Arrow-batched pandas UDF; everything around it stays in Spark.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _nfc_trim_lower(s: pd.Series) -> pd.Series:
    return s.map(
        lambda v: None if v is None else unicodedata.normalize("NFC", v).strip().lower(),
        na_action="ignore",
    )


_nfc_trim_lower_udf = F.pandas_udf(_nfc_trim_lower, T.StringType())


def nfc_trim_lower(c: Column | str) -> Column:
    """Unicode NFC, outer white space removed, then Unicode lower case."""
    c = F.col(c) if isinstance(c, str) else c
    return _nfc_trim_lower_udf(c)
