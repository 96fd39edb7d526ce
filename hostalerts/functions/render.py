"""The alert message: compact JSON with seven string keys in a fixed order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hostalerts.constants import ALERT_FILLER, ALERT_SAMPLE_TYPE


def alert_json(
    oracle_sid: Column,
    hostname: Column,
    sample_value: Column,
    sample_tm: Column,
    sample_type: str = ALERT_SAMPLE_TYPE,
    filler: str = ALERT_FILLER,
) -> Column:
    """``{"ORACLE_SID":..,"HOSTNAME":..,"SAMPLE_TYPE":..,"SAMPLE_VALUE":..,
    "EXT_COL1":..,"EXT_COL2":..,"SAMPLE_TM":..}``.

    Keys keep this order, nulls are written as ``null`` rather than dropped,
    and string contents are escaped only where JSON requires it.
    """
    record = F.struct(
        oracle_sid.cast("string").alias("ORACLE_SID"),
        hostname.cast("string").alias("HOSTNAME"),
        F.lit(sample_type).alias("SAMPLE_TYPE"),
        sample_value.cast("string").alias("SAMPLE_VALUE"),
        F.lit(filler).alias("EXT_COL1"),
        F.lit(filler).alias("EXT_COL2"),
        sample_tm.cast("string").alias("SAMPLE_TM"),
    )
    return F.to_json(record, {"ignoreNullFields": "false"})
