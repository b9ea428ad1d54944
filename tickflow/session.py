"""Helpers for Spark sessions, shared scratch space, caching and checkpointing."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_BROADCAST_ROWS = 200_000

_BATCH_SIZE_LOCK = threading.RLock()
_STATE_STORE_LOCK = threading.RLock()
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Results do not depend on these settings."""
    builder = SparkSession.builder.appName("tickflow").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
            )
        shared_dir = tempfile.mkdtemp(prefix="tickflow-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/tickflow/{label}-{uuid.uuid4().hex}"


def pin(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def broadcast_if_small(
    checkpointed: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint to a narrow, checkpointed DataFrame of at most ``max_rows`` rows. Larger ones are shuffled.

    Spark has no size statistics for a checkpointed result and would shuffle the other join side before learning its size.
    """
    return broadcast(checkpointed) if checkpointed.count() <= max_rows else checkpointed


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the context. Lost cache blocks are recomputed."""
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply SQL ``settings``. Streaming queries started in the context retain them."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches sent to Python to 2 MB, for rows that contain whole files.

    A lock prevents concurrent threads from restoring each other's setting.
    """
    with _BATCH_SIZE_LOCK, with_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}
    ):
        yield


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store instead of the executor heap for new streaming queries started in the context.

    Sessions with a custom state store and queries resuming from a checkpoint keep their provider. So do
    sessions on Hadoop's ``RawLocalFileSystem``, where Spark can't reload RocksDB files after a restart.
    """
    local_fs_impl = (
        spark._jsparkSession.sessionState().newHadoopConf().get("fs.file.impl", "")
    )
    with _STATE_STORE_LOCK:
        provider = spark.conf.get(_STATE_STORE_PROVIDER_KEY).replace(
            ".HDFSBackedStateStoreProvider", ".RocksDBStateStoreProvider"
        )
        with with_settings(
            spark,
            (
                {}
                if local_fs_impl.endswith(".RawLocalFileSystem")
                else {_STATE_STORE_PROVIDER_KEY: provider}
            ),
        ):
            yield


def run_concurrently(spark: SparkSession, steps: Iterable[Callable[[], Any]]) -> list:
    """Run a few independent steps concurrently, so their stages share the cluster, and return their results."""
    steps = list(steps)
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
