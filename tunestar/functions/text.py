"""Text helpers."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def fold_title(s: pd.Series) -> pd.Series:
    """Strip surrounding white space and apply full Unicode case folding
    (so 'STRASSE' and 'Straße' agree), batch by batch."""
    return s.map(lambda v: v.strip().casefold() if isinstance(v, str) else None)
