"""Normalize place names for matching."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def fold_name(name: Column | str) -> Column:
    """Lowercase a name and remove accents and punctuation, keeping letters and digits in any script.

    Spark has no Unicode normalization, so this runs as a Python UDF. Deduplicate names first.
    """

    @F.pandas_udf("string")
    def normalize_names(names: pd.Series) -> pd.Series:
        return names.map(_normalize_name, na_action="ignore")

    return normalize_names(name)


def _normalize_name(name: str) -> str:
    decomposed = unicodedata.normalize("NFKD", name)
    unaccented = "".join(
        c for c in decomposed if not unicodedata.category(c).startswith("M")
    )
    cleaned = "".join(
        c if c.isalpha() or c.isdecimal() else " " for c in unaccented.lower()
    )
    return " ".join(cleaned.split())
