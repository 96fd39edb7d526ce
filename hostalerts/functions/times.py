"""Zone-free wall-clock times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_hour(clock: Column) -> Column:
    """``clock`` cut down to its hour.  ``date_trunc`` would go through the session zone."""
    past = F.make_dt_interval(F.lit(0), F.lit(0), F.minute(clock), F.extract(F.lit("SECOND"), clock))
    return clock - past
