"""Point lookups against an external store, run concurrently inside tasks.

``mapInPandas`` hands each task Arrow batches; each distinct key of a batch is
looked up once, with at most ``capacity`` requests of a task in flight. A request that does not answer
within ``timeout_s`` yields ``on_timeout`` and is flagged, so the run can
report how many lookups timed out.
"""

from __future__ import annotations

import concurrent.futures as cf
import logging
import time
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow.dataset as pa_dataset
import pyarrow.fs as pa_fs
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.session import ship_package


class StoredTable:
    """A client that looks keys up in a stored Parquet table, a file or a folder of files.

    A request reads the row groups that can hold one of its keys, so the table passes
    through neither the driver nor a worker's memory. ``path`` must be open to the
    workers: a shared folder, or an address that Arrow can read (s3, gs, hdfs).
    """

    def __init__(self, path: str, key: str, value: str):
        store, at = pa_fs.FileSystem.from_uri(path) if ":/" in path else (pa_fs.LocalFileSystem(), path)
        self._rows = pa_dataset.dataset(at, filesystem=store, format="parquet")
        self._key, self._value = key, value

    def get_many(self, keys: list) -> dict:
        """The values of the keys that the table has; of repeated rows the first."""
        found = self._rows.to_table(columns=[self._key, self._value], filter=pa_dataset.field(self._key).isin(keys),
                                    use_threads=False)
        return dict(zip(*(c.to_pylist()[::-1] for c in found.columns)))

    def close(self) -> None:
        pass


def _lookup_batch(request: Callable, keys: list, pool: cf.ThreadPoolExecutor, capacity: int, timeout_s: float,
                  on_timeout, ordered: bool):
    """Look ``keys`` up with at most ``capacity`` requests in flight; each
    request has ``timeout_s`` from the moment a worker starts it. Returns the
    output order (input order, or completion order) and values and timeout
    flags by input position."""
    values = [None] * len(keys)
    timed_out = [False] * len(keys)
    done_order: list[int] = []
    inflight: dict[cf.Future, int] = {}
    started: dict[int, float] = {}

    def call(i, k):
        started[i] = time.monotonic()
        return request(k)

    def settle(fut: cf.Future) -> None:
        i = inflight.pop(fut)
        values[i] = fut.result()
        done_order.append(i)

    def expire(now: float) -> None:
        for fut, i in list(inflight.items()):
            t0 = started.get(i)
            if not fut.done() and t0 is not None and t0 + timeout_s <= now:
                fut.cancel()
                inflight.pop(fut)
                values[i] = on_timeout
                timed_out[i] = True
                done_order.append(i)

    def make_room(limit: int) -> None:
        while len(inflight) > limit:
            deadlines = [started[i] + timeout_s for i in inflight.values() if i in started]
            wait = max(0.0, min(deadlines) - time.monotonic()) if deadlines else 0.05
            finished, _ = cf.wait(list(inflight), timeout=wait, return_when=cf.FIRST_COMPLETED)
            for fut in finished:
                settle(fut)
            expire(time.monotonic())

    for i, k in enumerate(keys):
        if k is None or (isinstance(k, float) and pd.isna(k)):
            done_order.append(i)
            continue
        make_room(capacity - 1)
        inflight[pool.submit(call, i, k)] = i
    make_room(0)
    return (list(range(len(keys))) if ordered else done_order), values, timed_out


def _lookup_groups(client, keys: list, size: int, pool: cf.ThreadPoolExecutor, capacity: int, timeout_s: float,
                   on_timeout, ordered: bool):
    """`_lookup_batch` for a client whose ``get_many`` answers up to ``size`` keys at once with a dict."""
    known = [k for k in keys if k is not None]
    groups = [known[i:i + size] for i in range(0, len(known), size)]
    turn, answers, late = _lookup_batch(client.get_many, groups, pool, capacity, timeout_s, {}, ordered)
    place = {k: i for i, k in enumerate(keys)}
    order = [place[k] for g in turn for k in groups[g]] + [i for i, k in enumerate(keys) if k is None]
    values, timed_out = [None] * len(keys), [False] * len(keys)
    for group, answer, is_late in zip(groups, answers, late):
        for k in group:
            values[place[k]] = on_timeout if is_late else answer.get(k)
            timed_out[place[k]] = is_late
    return (list(range(len(keys))) if ordered else order), values, timed_out


def async_lookup(df: DataFrame, key: str, out: str, client_factory: Callable[[], object],
                 out_type: T.DataType = T.StringType(), capacity: int = 10,
                 timeout_s: float = 40.0, on_timeout=None, ordered: bool = True,
                 observation: Observation | None = None, fail_on_timeout: bool = False,
                 keys_per_request: int = 10_000) -> DataFrame:
    """Add ``out`` = ``client.get(key)`` for every row. A client that has ``get_many`` instead gets
    the distinct keys of a batch together, up to ``keys_per_request`` at a time.

    Rows keep their order within a partition when ``ordered``; otherwise each
    batch is emitted in completion order. Timeouts give ``on_timeout``; the workers
    log them, and ``observation`` gets their number as ``lookup_timeouts``. With
    ``fail_on_timeout`` a timeout fails the task instead (and the job, once
    Spark's task retries are used up).
    """
    ship_package(df.sparkSession)
    schema = T.StructType(df.schema.fields + [T.StructField(out, out_type, True),
                                               T.StructField("_timed_out", T.BooleanType(), False)])
    integral = isinstance(df.schema[key].dataType, T.IntegralType)

    def key_list(col: pd.Series) -> list:
        # pandas turns an integer column with NULLs into floats; the store gets the integers back.
        return [None if pd.isna(x) else (int(x) if integral else x) for x in col.tolist()]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        try:
            # Spare threads absorb calls abandoned after a timeout.
            with cf.ThreadPoolExecutor(max_workers=2 * capacity) as pool:
                for pdf in batches:
                    keys = key_list(pdf[key])
                    distinct = list(dict.fromkeys(keys))
                    if hasattr(client, "get_many"):
                        order, values, flags = _lookup_groups(client, distinct, keys_per_request, pool, capacity,
                                                              timeout_s, on_timeout, ordered)
                    else:
                        order, values, flags = _lookup_batch(client.get, distinct, pool, capacity,
                                                             timeout_s, on_timeout, ordered)
                    if any(flags):
                        late = f"{sum(flags)} lookups took longer than {timeout_s} s"
                        if fail_on_timeout:
                            raise TimeoutError(late)
                        logging.getLogger("eventlens.lookup").warning(late)
                    answers = dict(zip(distinct, values))
                    # The first row of a key stands for its request when timeouts are counted.
                    late_keys = pd.Series([k for k, f in zip(distinct, flags) if f], dtype=pdf[key].dtype)
                    res = pdf.assign(**{out: [answers[k] for k in keys],
                                        "_timed_out": pdf[key].isin(late_keys) & ~pdf[key].duplicated()})
                    if not ordered:
                        turn = {distinct[i]: n for n, i in enumerate(order)}
                        res = res.iloc[sorted(range(len(keys)), key=lambda i: turn[keys[i]])]
                    yield res.reset_index(drop=True)
        finally:
            client.close()

    result = df.mapInPandas(run, schema)
    if observation is not None:
        result = result.observe(observation, F.count(F.when(F.col("_timed_out"), 1)).alias("lookup_timeouts"))
    return result.drop("_timed_out")


def ordered_lookup(df: DataFrame, order_col: str, key: str, out: str, client_factory,
                   num_partitions: int | None = None, **kwargs) -> DataFrame:
    """Lookups whose output follows ``order_col``: the input is range
    partitioned and sorted first, so partition order and row order agree."""
    cut = [order_col] if num_partitions is None else [num_partitions, order_col]
    sorted_df = df.repartitionByRange(*cut).sortWithinPartitions(order_col)
    return async_lookup(sorted_df, key, out, client_factory, ordered=True, **kwargs)


def distinct_key_lookup(df: DataFrame, key: str, out: str, client_factory,
                        out_type: T.DataType = T.StringType(), **kwargs) -> DataFrame:
    """Look every distinct non-NULL key up once, in completion order, and join
    the answers back to the rows (NULL keys get NULL)."""
    keys = df.select(key).where(F.col(key).isNotNull()).distinct()
    answers = async_lookup(keys, key, out, client_factory, out_type=out_type, ordered=False, **kwargs)
    return df.join(answers, on=key, how="left")
