"""Text expressions shared by the jobs."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Edge white space: Unicode spaces, tabs and line breaks (Spark's trim removes spaces only).
_EDGE_WS = r"^[\s\u00a0\u2000-\u200b\u3000]+|[\s\u00a0\u2000-\u200b\u3000]+$"


def clean(c: Column | str) -> Column:
    """Trim edge white space."""
    return F.regexp_replace(F.col(c) if isinstance(c, str) else c, _EDGE_WS, "")


def norm(c: Column | str) -> Column:
    """Trim edge white space and lower-case: the comparison form of status and city text."""
    return F.lower(clean(c))


def norm_upper(c: Column | str) -> Column:
    return F.upper(clean(c))


def is_blank(c: Column | str) -> Column:
    """True for null or for text that is empty after trimming."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNull() | (clean(col) == F.lit(""))


# Slug rule: the letters folded when building slugs, and what they fold to.
SLUG_FOLD_FROM = " áéíóúñ"
SLUG_FOLD_TO = "-aeioun"


def slug(c: Column | str) -> Column:
    """URL slug: lower-case, each space to '-', fold only á é í ó ú ñ, then trim edges.

    Trimming comes last, so edge spaces have already become hyphens; punctuation
    and other letters (such as ü) are kept.
    """
    col = F.col(c) if isinstance(c, str) else c
    return clean(F.translate(F.lower(col), SLUG_FOLD_FROM, SLUG_FOLD_TO))


def slug_family(c: Column | str) -> Column:
    """The slug with every trailing '-<digits>' group removed.

    Candidates ``base``, ``base-1``, ``base-2`` … all share the family of ``base``,
    so uniqueness clashes can only happen inside one family.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, r"(-[0-9]+)+$", "")


def search_words(c: Column | str) -> Column:
    """All words of a text in the form that search compares: lower case, without accents.

    A word is a longest run of letters and decimal digits. Null gives no words.
    """
    @F.pandas_udf("string")
    def decompose(text: pd.Series) -> pd.Series:
        return text.map(lambda t: t.lower() if t.isascii() else unicodedata.normalize("NFD", t.lower()), na_action="ignore")

    col = F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(""))
    return F.regexp_extract_all(F.regexp_replace(decompose(col), r"\p{M}+", ""), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))
