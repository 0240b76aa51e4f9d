"""Season labels derived from the provider's start year."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def season_label(col: Column | str) -> Column:
    """``'2023'`` gives ``'2023_24'`` and ``'1999'`` gives ``'1999_00'``; other text gives NULL."""
    year = _col(col)
    ok = year.rlike(r"^[0-9]{4}$")
    next_two = F.lpad(((year.cast("int") + 1) % 100).cast("string"), 2, "0")
    return F.when(ok, F.concat(year, F.lit("_"), next_two))


def season_name(col: Column | str) -> Column:
    """``'2023'`` gives ``'2023/24'``, the display name used by every analysis."""
    return F.translate(season_label(col), "_", "/")
