"""Text normalisation for matching people across spelling variants.

Spark has no Unicode normalisation function, so NFC runs in a vectorised
pandas UDF (Arrow batches, one ``str.normalize`` call per batch). Trimming and
lower-casing stay built-in expressions.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def nfc(text: pd.Series) -> pd.Series:
    """Unicode NFC form of each value; NULL stays NULL."""
    return text.str.normalize("NFC")


def normalise_name(column: str | Column) -> Column:
    """NFC, trimmed and lower-cased; NULL stays NULL."""
    c = F.col(column) if isinstance(column, str) else column
    return F.lower(F.trim(nfc(c)))


def normalise_email(column: str | Column) -> Column:
    """Trimmed and lower-cased; NULL stays NULL."""
    c = F.col(column) if isinstance(column, str) else column
    return F.lower(F.trim(c))
