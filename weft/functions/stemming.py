"""Arrow-batched stemming UDFs. They run only over distinct words, never over every token."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weft.functions.porter import porter_stem
from weft.functions.snowball import snowball_stem


@F.pandas_udf(T.StringType())
def porter_udf(words: pd.Series) -> pd.Series:
    return words.map(porter_stem, na_action="ignore")


@F.pandas_udf(T.StringType())
def snowball_udf(words: pd.Series) -> pd.Series:
    return words.map(snowball_stem, na_action="ignore")
