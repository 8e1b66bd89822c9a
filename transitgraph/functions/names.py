"""Station name normalization."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_name(name: Column | str) -> Column:
    """Trim surrounding spaces, normalize to Unicode NFC and lowercase a name, independently of the locale.

    Spark has no Unicode normalization, so this uses a pandas UDF. Apply it to distinct names, never to the full calls table.
    """

    @F.pandas_udf("string")
    def normalize_udf(names: pd.Series) -> pd.Series:
        return names.map(
            lambda text: unicodedata.normalize("NFC", text.strip(" ")).lower(),
            na_action="ignore",
        )

    return normalize_udf(name)
