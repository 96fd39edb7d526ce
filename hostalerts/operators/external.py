"""Per-record calls to an outside service, for lookups that cannot be scanned.

When the lookup target is a table Spark can read, join it instead
(``operators.lookup``): one scan per batch beats one round trip per record.
When it is a service, ``external_lookup`` calls it from ``mapInPandas``:

* one client per task, opened from ``client_factory`` (a context manager) and
  closed when the task ends, reused for every record of the task;
* at most ``capacity`` calls in flight per task (the load on the service is
  ``capacity`` times the running tasks);
* ``ordered=True`` emits results in input order, ``False`` as calls complete;
* a call that overruns ``timeout`` seconds fails the task
  (``on_timeout="fail"``) or yields ``fallback`` with status ``timeout``.
  Python cannot stop a running thread, so the deadline is also passed to the
  client, which should give up on its own.  A call that does not is still in
  flight and keeps its place; when such calls hold every place for
  ``PATIENCE`` seconds, the task fails.

Every input row yields exactly one output row.  Calls are repeated when a task
is retried, so lookups must be read-only.
"""

from __future__ import annotations

import concurrent.futures as cf
import time
from collections import deque
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from hostalerts.shipping import ship_by_value

ship_by_value(__name__)

#: Seconds to wait for a place when calls that overran hold all of them.
PATIENCE = 60.0
STATUS_OK = "ok"
STATUS_TIMEOUT = "timeout"


def _inline_calls(client, requests: list, timeout: float | None, on_timeout: str, fallback):
    """Calls made one at a time on the task thread (one in flight), for
    clients that answer from memory; a call that overran is reported late."""
    for i, req in enumerate(requests):
        start = time.monotonic()
        deadline = None if timeout is None else start + timeout
        value = client.lookup(req, deadline)
        if deadline is not None and time.monotonic() > deadline:
            if on_timeout == "fail":
                raise TimeoutError(f"lookup of record {i} overran {timeout} s")
            yield i, fallback, STATUS_TIMEOUT
        else:
            yield i, value, STATUS_OK


def _calls(
    client,
    requests: list,
    capacity: int,
    ordered: bool,
    timeout: float | None,
    on_timeout: str,
    fallback,
) -> Iterator[tuple[int, object, str]]:
    """Yield ``(index, result, status)`` with at most ``capacity`` calls in flight."""
    pool = cf.ThreadPoolExecutor(max_workers=capacity)
    waiting = deque(enumerate(requests))
    pending: deque = deque()  # (index, deadline, call)
    late: set = set()  # calls that overran and have not ended yet
    try:
        while waiting or pending:
            late = {call for call in late if not call.done()}
            while waiting and len(pending) + len(late) < capacity:
                i, request = waiting.popleft()
                deadline = None if timeout is None else time.monotonic() + timeout
                pending.append((i, deadline, pool.submit(client.lookup, request, deadline)))
            if not pending:
                if not cf.wait(late, PATIENCE, cf.FIRST_COMPLETED).done:
                    raise TimeoutError(f"{len(late)} lookups overran {timeout} s and still hold every place")
                continue
            # All calls have the same time, so the oldest one's deadline comes first.
            if not ordered and (done := cf.wait([p[2] for p in pending], _remaining(pending[0][1]), cf.FIRST_COMPLETED).done):
                i, deadline, call = next(p for p in pending if p[2] in done)
                pending.remove((i, deadline, call))
            else:
                i, deadline, call = pending.popleft()
            try:
                yield i, call.result(timeout=_remaining(deadline)), STATUS_OK
            except cf.TimeoutError:
                if on_timeout == "fail":
                    raise TimeoutError(f"lookup of record {i} overran {timeout} s") from None
                late.add(call)
                yield i, fallback, STATUS_TIMEOUT
    finally:
        # Do not wait for calls that overran: they are answered already (or
        # failed the task).  Queued calls are cancelled.
        pool.shutdown(wait=False, cancel_futures=True)


def _remaining(deadline: float | None) -> float | None:
    if deadline is None:
        return None
    return max(0.0, deadline - time.monotonic())


def external_lookup(
    df: DataFrame,
    client_factory: Callable[[], AbstractContextManager],
    request: str,
    result: T.StructField,
    capacity: int = 20,
    ordered: bool = True,
    timeout: float | None = 100.0,
    on_timeout: str = "fail",
    fallback=None,
    status: str = "lookup_status",
) -> DataFrame:
    """Add ``result`` (from ``client.lookup(request_value, deadline)``) and
    ``status`` to every row of ``df``.

    ``client_factory()`` must return a context manager whose value has a
    ``lookup(request, deadline)`` method; ``deadline`` is a
    ``time.monotonic()`` value or None.  Rows keep their partition; with
    ``ordered`` they also keep their order within it.  A client whose
    ``blocking`` attribute is False answers without waiting on anything, so
    its calls run one at a time on the task thread, skipping thread hand-offs.
    """
    if on_timeout not in ("fail", "fallback"):
        raise ValueError("on_timeout must be 'fail' or 'fallback'")
    out_schema = T.StructType(list(df.schema.fields) + [result, T.StructField(status, T.StringType(), False)])
    result_name = result.name

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with client_factory() as client:
            for pdf in batches:
                requests = pdf[request].tolist()
                values = [None] * len(requests)
                states = [None] * len(requests)
                order = []
                if getattr(client, "blocking", True):
                    calls = _calls(client, requests, capacity, ordered, timeout, on_timeout, fallback)
                else:
                    calls = _inline_calls(client, requests, timeout, on_timeout, fallback)
                for i, value, state in calls:
                    values[i], states[i] = value, state
                    order.append(i)
                out = pdf.iloc[order].reset_index(drop=True)
                out[result_name] = [values[i] for i in order]
                out[status] = [states[i] for i in order]
                yield out

    return df.mapInPandas(run, out_schema)
