"""Folding of party names, so that spelling habits do not tell equal names apart."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with Unicode's White_Space property.
_BLANKS = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def fold_text(name: str) -> str:
    """Upper case without accents and other combining marks, with single blanks between words."""
    letters = "".join(c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c)[0] != "M")
    return _BLANKS.sub(" ", letters.upper()).strip(" ")


def folded_name(name: Column | str) -> Column:
    """:func:`fold_text` of a column; null stays null."""

    @F.pandas_udf("string")
    def fold(names: pd.Series) -> pd.Series:
        return names.map(fold_text, na_action="ignore")

    return fold(name)
