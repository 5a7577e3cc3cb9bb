"""Text folds for comparing spellings.

Spark SQL has no Unicode normalization function, so the folds run as
vectorized pandas UDFs. Callers apply them to distinct values only (after a
JVM-side aggregation), which keeps the Python work proportional to the
vocabulary rather than to the number of lines. The UDF bodies are built
inside the factories so executors need nothing beyond the standard library
and pandas.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def fold_case_and_form(col: Column) -> Column:
    """Trim white space, compose Unicode (NFC), lower-case. Accents are kept."""

    def fold(values):
        import unicodedata
        return values.map(lambda t: unicodedata.normalize("NFC", t.strip()).lower(),
                          na_action="ignore")

    return F.pandas_udf(fold, T.StringType(), functionType=None)(col)


def fold_case_form_and_accents(col: Column) -> Column:
    """Trim white space, decompose Unicode, drop combining marks, lower-case."""

    def fold(values):
        import unicodedata

        def one(t):
            decomposed = unicodedata.normalize("NFD", t.strip())
            return "".join(ch for ch in decomposed if not unicodedata.combining(ch)).lower()

        return values.map(one, na_action="ignore")

    return F.pandas_udf(fold, T.StringType(), functionType=None)(col)


def compose_form(col: Column) -> Column:
    """Compose Unicode (NFC); case, accents and spaces are kept."""

    def compose(values):
        import unicodedata
        return values.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")

    return F.pandas_udf(compose, T.StringType(), functionType=None)(col)
