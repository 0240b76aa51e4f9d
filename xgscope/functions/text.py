"""Text clean-up rules for provider feeds, as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING_TOKENS = ["", "None", "NA", "null", "nan"]
"""Whole text values that a raw feed uses for a missing value."""

_EDGE_SPACE = r"^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(col: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, newlines), as Python's ``str.strip``."""
    return F.regexp_replace(_col(col), _EDGE_SPACE, "")


def null_if_missing(col: Column | str) -> Column:
    """NULL for the whole values '', 'None', 'NA', 'null' and 'nan'; other text as written."""
    c = _col(col)
    return F.when(~c.isin(*MISSING_TOKENS), c)


def simplify_position(col: Column | str) -> Column:
    """Primary role from a multi-code position such as ``'F M S'``.

    The text is stripped and upper-cased; by prefix GK gives GK, D gives DF,
    M gives MF and F gives FW. NULL, blank or anything else gives Unknown.
    """
    p = F.upper(strip(col))
    return (
        F.when(p.startswith("GK"), F.lit("GK"))
        .when(p.startswith("D"), F.lit("DF"))
        .when(p.startswith("M"), F.lit("MF"))
        .when(p.startswith("F"), F.lit("FW"))
        .otherwise(F.lit("Unknown"))
    )


def last_team(col: Column | str) -> Column:
    """The club after the last comma of a team text, stripped; NULL stays NULL."""
    return strip(F.substring_index(_col(col), ",", -1))
