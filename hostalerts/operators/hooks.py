"""User functions over records and over count windows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import types as T

from hostalerts.shipping import ship_by_value

ship_by_value(__name__)


def map_records(
    df: DataFrame,
    fn: Callable[..., Column] | Callable[[pd.DataFrame], pd.DataFrame],
    schema: T.StructType | None = None,
) -> DataFrame:
    """Apply a one-to-one user function to every record of a table or stream.

    Without ``schema``, ``fn`` takes the DataFrame's columns as Columns and
    returns a Column or a list of Columns: the work stays in the JVM.  With
    ``schema``, ``fn`` maps a pandas batch to a pandas batch of the same length
    (arbitrary Python, run on Arrow batches); a length change is an error.
    """
    if schema is None:
        out = fn(*[df[c] for c in df.columns])
        return df.select(*(out if isinstance(out, (list, tuple)) else [out]))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            res = fn(pdf)
            if len(res) != len(pdf):
                raise ValueError(f"map_records function returned {len(res)} rows for {len(pdf)}")
            yield res

    return df.mapInPandas(run, schema)


def window_apply(
    windowed: DataFrame,
    fn: Callable[[dict, list[dict]], list[dict]],
    schema: T.StructType,
    keys: tuple[str, ...],
    win: str = "win",
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Apply ``fn(key, window)`` to every row's count window; emit its rows.

    ``key`` maps the key columns to their values, ``window`` is the list of
    window records oldest first; ``fn`` returns zero or more dicts matching
    ``schema`` (the ``carry`` columns of the row are added to each).  Each
    window is one row already, so no group is ever collected.
    """
    out_schema = T.StructType([windowed.schema[c] for c in carry] + list(schema.fields))
    names = [f.name for f in schema.fields]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for rec in pdf.to_dict("records"):
                key = {k: rec[k] for k in keys}
                window = [dict(x) for x in rec[win]]
                for produced in fn(key, window) or []:
                    rows.append({**{c: rec[c] for c in carry}, **{n: produced.get(n) for n in names}})
            yield pd.DataFrame(rows, columns=[f.name for f in out_schema.fields])

    return windowed.select(*dict.fromkeys([*carry, *keys, win])).mapInPandas(run, out_schema)
