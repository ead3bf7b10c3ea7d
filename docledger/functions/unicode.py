"""Unicode normalisation, the one text rule Spark has no native function for."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def nfkc_key(col: Column) -> Column:
    """NFKC-normalised, outer-trimmed, upper-cased text (null stays null).

    NFKC turns full-width letters and digits into ASCII. The worker function
    is defined locally so it is shipped by value and needs nothing but the
    standard library on executors; it runs Arrow-batched.
    """

    def normalise(s):
        import unicodedata

        return s.map(lambda x: None if x is None else
                     unicodedata.normalize("NFKC", x).strip().upper())

    return F.pandas_udf(normalise, StringType())(col)
