"""Zone-less time literals."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz(value: datetime) -> Column:
    """A ``timestamp_ntz`` literal with exactly this wall-clock time.

    Built from text, so neither the Python process's nor the session's time
    zone can shift it."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
