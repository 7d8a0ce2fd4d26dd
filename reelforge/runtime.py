"""Spark session setup, checkpointing and parallelism helpers."""

from __future__ import annotations

import atexit
import queue
import shutil
import sys
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any, NamedTuple
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from reelforge.errors import JobError

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_OBSERVATION_SECONDS = 10

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The next three settings reduce planning and codegen overhead, which adds up in jobs with many small stages.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Use the JVM's Unicode case mappings; loading the ICU tables takes several seconds per executor.
    "spark.sql.icu.caseMappings.enabled": "false",
}


class TableSize(NamedTuple):
    """A table's row count and estimated in-memory size."""

    rows: int
    bytes: int


_stored_sizes: WeakKeyDictionary[DataFrame, TableSize] = WeakKeyDictionary()


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session tuned for these jobs. Master and memory come from ``settings`` or ``spark-submit``."""
    return (
        SparkSession.builder.appName("reelforge")
        .config(map=SESSION_SETTINGS | (settings or {}))
        .getOrCreate()
    )


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out, and then gets a temporary folder that ends with the process.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not _is_local(spark):
            raise JobError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="reelforge-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, for use when the caller gives no output path."""
    return f"{shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory, so they are computed once and survive executor loss."""
    return rows if rows in _stored_sizes else materialize_and_measure(rows)[0]


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize several DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *[partial(materialize, df) for df in dfs]
    )


def materialize_and_measure(
    rows: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list]:
    """Checkpoint ``rows`` like ``materialize``, and compute global ``aggregates`` in the same pass."""
    shared_folder(rows.sparkSession)
    observation = Observation()
    metrics = [
        F.count("*"),
        F.expr(f"nvl(sum({_bytes_sql('', rows.schema)}), 0)"),
        *aggregates,
    ]
    df = rows.observe(observation, F.struct(*metrics).alias("figures")).checkpoint()
    row_count, byte_count, *values = (
        _get_observed_metrics(observation).get("figures") or df.agg(*metrics).first()
    )
    df = _with_bounded_estimate(df)
    _stored_sizes[df] = TableSize(row_count, byte_count)
    return df, values


def _with_bounded_estimate(df: DataFrame) -> DataFrame:
    """Return the checkpointed DataFrame, dropping its ``sizeInBytes`` estimate if that is unrealistically large.

    Spark estimates a join's size as the product of its input sizes, and checkpoints inherit the estimate. In an
    iterative job, its digit count triples with each iteration, until planning takes far longer than execution.
    """
    spark = df.sparkSession
    plan = df._jdf.logicalPlan()
    if plan.stats().sizeInBytes() < 1 << 63:
        return df
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(
            plan.rdd(), df._jdf.schema(), False
        ),
        spark,
    )


def _get_observed_metrics(observation: Observation) -> dict:
    """Return the observed metrics, or an empty dict on timeout, since Spark's event queue drops events when full."""
    result_queue = queue.SimpleQueue()
    threading.Thread(
        target=lambda: result_queue.put(observation.get), daemon=True
    ).start()
    try:
        return result_queue.get(timeout=_OBSERVATION_SECONDS)
    except queue.Empty:
        return {}


def stored_size(materialized_df: DataFrame) -> TableSize:
    """Return the size recorded when ``materialize`` wrote the DataFrame. Does not trigger a Spark job."""
    return _stored_sizes[materialized_df]


def _bytes_sql(path: str, dtype: DataType) -> str:
    """Build a SQL expression that estimates the uncompressed size in bytes of the field at ``path``."""
    if isinstance(dtype, StructType):
        return " + ".join(
            _bytes_sql(f"{path}.`{field.name}`".lstrip("."), field.dataType)
            for field in dtype
        )
    if isinstance(dtype, StringType):
        return f"16 + nvl(octet_length({path}), 0)"
    if isinstance(dtype, ArrayType):
        text_bytes = (
            f"octet_length(concat_ws('', {path}))"
            if isinstance(dtype.elementType, StringType)
            else "0"
        )
        return f"24 + 16 * nvl(array_size({path}), 0) + {text_bytes}"
    return "8"


def repartition_across_cluster(rows: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition rows across the cluster before a step that is compute-heavy relative to its input size.

    Adaptive query execution sizes partitions by bytes and would otherwise coalesce such a step into a few tasks.
    """
    spark = rows.sparkSession
    # With dynamic allocation, few cores may be available yet, so also consider the shuffle partition count.
    shuffle_partitions = (
        0 if _is_local(spark) else int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return rows.repartition(
        max(spark.sparkContext.defaultParallelism, shuffle_partitions), *keys
    )


def repartition_deterministically(
    rows: DataFrame, key: str, n_partitions: int
) -> DataFrame:
    """Partition and sort by a unique key, so MLlib's seeded sampling produces the same model on any cluster."""
    return rows.repartition(max(n_partitions, 1), F.xxhash64(key)).sortWithinPartitions(
        key
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    shared_folder(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python rows that Spark can inline without starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
