"""A key-value lookup store in the shared folder, for per-record lookups.

Some consumers must look records up one at a time (through
``operators.external.external_lookup``) rather than join a table: a service
interface, a bounded number of calls in flight, replies in input order.  This
module gives them a store to call: Spark writes the lookup table into
``buckets`` folders by a hash of the key, and a client opened once per task
reads only the bucket files its records touch (with Arrow), keeping them for
the rest of the task while there is room.  The table reaches the tasks through the shared folder,
never through the driver, and each task holds at most the buckets it needs.
"""

from __future__ import annotations

import re

import pyarrow.dataset as ds
import pyarrow.fs as pafs
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostalerts.session import scratch_path
from hostalerts.shipping import ship_by_value

ship_by_value(__name__)

HASH_SEED = 42  # the seed of Spark's xxhash64, so both sides route a key alike


def bucket_of(key: str, buckets: int) -> int:
    """The bucket Spark's ``pmod(xxhash64(key), buckets)`` gives ``key``."""
    h = xxhash.xxh64_intdigest(key.encode("utf-8"), seed=HASH_SEED)
    if h >= 1 << 63:
        h -= 1 << 64
    return h % buckets


# Keys per bucket a client holds in memory at most (about 100 MB of Python
# objects); larger tables get more buckets.
MAX_BUCKET_KEYS = 1_000_000


def buckets_for(rows: int, minimum: int = 64) -> int:
    """Bucket count so that no bucket holds more than ``MAX_BUCKET_KEYS`` keys
    on average."""
    return max(minimum, -(-rows // MAX_BUCKET_KEYS))


def write_lookup_store(table: DataFrame, key: str, value: str, buckets: int, path: str | None = None) -> str:
    """Write ``(key, value)`` rows of ``table`` (keys unique, not null) as a
    bucketed store; return its folder."""
    path = path or scratch_path(table.sparkSession, "lookup-store")
    (
        table.where(F.col(key).isNotNull())
        .select(F.col(key).alias("k"), F.col(value).alias("v"), F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).alias("bucket"))
        .repartition(buckets, "bucket")
        .write.partitionBy("bucket")
        .parquet(path)
    )
    return path


class LookupStoreClient:
    """Per-task client of a store written by :func:`write_lookup_store`.

    ``lookup(key, deadline)`` returns the stored value or ``default``; a NULL
    key matches nothing.  Bucket files are read on first use; after that the
    client answers from memory, so it is not ``blocking``.
    """

    blocking = False

    def __init__(self, path: str, buckets: int, default=None):
        self.path, self.buckets, self.default = path, buckets, default
        self.loaded: dict[int, dict] = {}

    def __enter__(self):
        # Spark writes local paths as file:/x, which Arrow does not read as a URI.
        local = re.sub("^file:/+", "/", self.path)
        self.files, self.root = (pafs.LocalFileSystem(), local) if local.startswith("/") else pafs.FileSystem.from_uri(self.path)
        if self.files.get_file_info(self.root).type != pafs.FileType.Directory:
            raise FileNotFoundError(f"no lookup store at {self.path}")
        return self

    def __exit__(self, *exc):
        self.loaded.clear()
        return False

    def _bucket(self, b: int) -> dict:
        if b not in self.loaded:
            entries: dict = {}
            folder = f"{self.root}/bucket={b}"
            if self.files.get_file_info(folder).type == pafs.FileType.Directory:
                t = ds.dataset(folder, filesystem=self.files, format="parquet").to_table(columns=["k", "v"])
                entries.update(zip(t.column("k").to_pylist(), t.column("v").to_pylist()))
            while self.loaded and len(entries) + sum(map(len, self.loaded.values())) > MAX_BUCKET_KEYS:
                del self.loaded[next(iter(self.loaded))]
            self.loaded[b] = entries
        return self.loaded[b]

    def lookup(self, key, deadline=None):
        if key is None:
            return self.default
        return self._bucket(bucket_of(key, self.buckets)).get(key, self.default)
