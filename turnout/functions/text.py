"""Text normalisation for free-text labels.

Spark has no Unicode normalisation function, so NFKC runs in a vectorised
pandas UDF (Arrow batches); lower-casing, trimming and white-space collapsing
stay in built-in expressions. Callers pass each distinct text once, so the
Python side sees the spellings, not the rows.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


@pandas_udf(StringType())
def nfkc(texts: pd.Series) -> pd.Series:
    """Unicode NFKC normal form; NULL stays NULL."""
    return texts.map(lambda t: unicodedata.normalize("NFKC", t) if isinstance(t, str) else None)


def label_text(c) -> Column:
    """NFKC, lower case, no surrounding white space, inner runs of white space as one space."""
    c = F.col(c) if isinstance(c, str) else c
    lowered = F.lower(nfkc(c))
    trimmed = F.regexp_replace(lowered, r"(?U)^\s+|\s+$", "")
    return F.regexp_replace(trimmed, r"(?U)\s+", " ")
