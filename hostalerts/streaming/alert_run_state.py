"""Runs of consecutive alerting samples on a stream, each emitted when it ends."""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from hostalerts.constants import ARRIVAL_ORDER
from hostalerts.shipping import ship_by_value

ship_by_value(__name__)

RUN = (
    "first_partition int, first_offset long, last_partition int, last_offset long, "
    "first_ts timestamp_ntz, last_ts timestamp_ntz, alerts long, peak int"
)


def _as_int(series: pd.Series) -> np.ndarray:
    if pd.api.types.is_datetime64_any_dtype(series):
        return series.to_numpy().astype("datetime64[ns]").astype(np.int64)
    return series.to_numpy()


def new_arrivals(rows: pd.DataFrame, order: tuple[str, ...], last_offsets: dict[str, int]) -> Iterator[int]:
    """Places of the rows not seen before, in arrival order; notes their offsets.

    Each topic partition is read in offset order, so only a repeat can be at or
    below the last offset of its own partition."""
    ords = [_as_int(rows[c]) for c in order]
    partitions, offsets = rows[order[-2]].tolist(), rows[order[-1]].tolist()
    for i in np.lexsort(ords[::-1]).tolist():
        partition, offset = str(partitions[i]), offsets[i]
        if offset > last_offsets.get(partition, -1):
            last_offsets[partition] = offset
            yield i


def make_run_function(keys: tuple[str, ...], size: int):
    """The per-key state function for :func:`breach_runs_stream`.

    Its state is the last offset of each topic partition, the values of the newest
    samples, and the open run (None when the newest sample did not alert)."""

    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(batches, ignore_index=True)
        last_offsets, window, run = json.loads(state.get[0]) if state.exists else ({}, [], None)
        partitions, offsets, values, limits = (rows[c].tolist() for c in ("msg_partition", "msg_offset", "v", "lim"))
        times = rows["ingest_ts"].astype("datetime64[us]").astype("int64").tolist()
        ended = []
        for i in new_arrivals(rows, ARRIVAL_ORDER, last_offsets):
            window = [*window, values[i]][-size:]
            if len(window) == size and min(window) >= limits[i]:
                here = {"partition": partitions[i], "offset": offsets[i], "ts": times[i]}
                run = run or {**{f"first_{k}": v for k, v in here.items()}, "alerts": 0, "peak": values[i]}
                run |= {f"last_{k}": v for k, v in here.items()}
                run["alerts"] += 1
                run["peak"] = max(run["peak"], values[i])
            elif run:
                ended.append(run)
                run = None
        state.update((json.dumps([last_offsets, window, run]),))
        if ended:
            found = pd.DataFrame([dict(zip(keys, key)) | run for run in ended])
            for clock in ("first_ts", "last_ts"):
                found[clock] = found[clock].astype("datetime64[us]")
            yield found

    return step


def breach_runs_stream(samples: DataFrame, keys: tuple[str, ...], size: int) -> DataFrame:
    """Per key, each longest series of adjacent samples whose count window of ``size``
    values ``v`` lies at or above the sample's ``lim``.

    A run is appended when the key's next sample does not alert, however much later.
    State never expires, and repeated captures of an offset are left out."""
    found = T.StructType([samples.schema[k] for k in keys] + T.StructType.fromDDL(RUN).fields)
    return samples.groupBy(*keys).applyInPandasWithState(
        make_run_function(keys, size), found, "state string", "append", GroupStateTimeout.NoTimeout
    )
