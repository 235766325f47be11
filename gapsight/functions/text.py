"""Matching and normalization of manually entered text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def contains_keyword(text: Column | str, keyword: Column | str) -> Column:
    """Check whether ``text`` contains ``keyword``, ignoring case. Wildcards are not supported."""
    return F.upper(text).contains(F.upper(F.lit(keyword)))


def clean_code(text: Column | str) -> Column:
    """Trim and uppercase a code, returning null if the result is empty."""
    return F.nullif(F.upper(F.trim(text)), F.lit(""))


def clean_serial(text: Column | str) -> Column:
    """Trim and uppercase a serial number.

    Values with no digit from 1 to 9, such as 'n/a' or all zeros, are placeholders and become null.
    """
    return F.when(F.regexp_like(text, F.lit("[1-9]")), F.upper(F.trim(text)))
