"""Lenient kick-off time parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_KICKOFF = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"


def parse_kickoff(col: Column | str) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS`` or ``YYYY-MM-DD`` as a timestamp without zone.

    Anything else (blank, ``TBC``, a truncated or impossible date) gives NULL.
    Parsing straight to ``timestamp_ntz`` keeps the wall-clock value whatever
    the session time zone, daylight-saving gaps included.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(_KICKOFF), c.try_cast("timestamp_ntz"))
