"""Text analysis for the name index: lower case, accents stripped, word runs.

Spark has no Unicode normalisation function, so the analysis of one string
runs in a pandas UDF (one Arrow batch per call).  It only turns a name into
its terms; counting, joining and ranking stay in Spark.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, StringType

# English stop words dropped from names and queries.
STOP_WORDS = frozenset({"a", "an", "and", "at", "of", "the", "in", "on", "to"})

_WORD = re.compile(r"[^\W_]+")


def analyze_value(text: str | None, stop_words=STOP_WORDS) -> list[str]:
    """Terms of one string: lower case, accents stripped (decompose, drop
    combining marks), maximal runs of letters and digits, stop words dropped."""
    if text is None:
        return []
    decomposed = unicodedata.normalize("NFD", text.lower())
    stripped = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return [t for t in _WORD.findall(stripped) if t not in stop_words]


@pandas_udf(ArrayType(StringType()))
def analyze(texts: pd.Series) -> pd.Series:
    return texts.map(analyze_value, na_action="ignore")
