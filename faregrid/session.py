"""Session helpers: shared scratch folders and recommended settings."""

from __future__ import annotations

import threading
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings that suit these jobs; apply them when building a session.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The cleaning projection is one large generated method; above this size
    # the JVM would interpret it, so Spark compiles operators separately.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"
_METHOD_LIMIT = 8000
_lock = threading.Lock()
_depth: dict[int, int] = {}
_saved: dict[int, str | None] = {}


@contextmanager
def compilable_methods(spark: SparkSession):
    """Run the enclosed actions with generated methods kept small enough for the JIT.

    Only lowers the limit (a stricter setting is kept) and restores the
    session's value when the outermost block ends, so nested and concurrent
    writes of one run share one setting.
    """
    key = id(spark)
    with _lock:
        if _depth.get(key, 0) == 0:
            current = spark.conf.get(_METHOD_LIMIT_KEY, None)
            _saved[key] = current
            if current is None or int(current) > _METHOD_LIMIT:
                spark.conf.set(_METHOD_LIMIT_KEY, str(_METHOD_LIMIT))
        _depth[key] = _depth.get(key, 0) + 1
    try:
        yield
    finally:
        with _lock:
            _depth[key] -= 1
            if _depth[key] == 0:
                previous = _saved.pop(key)
                if previous is None:
                    spark.conf.unset(_METHOD_LIMIT_KEY)
                else:
                    spark.conf.set(_METHOD_LIMIT_KEY, previous)


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, else the warehouse folder.

    ``spark.checkpoint.dir`` (or the context's checkpoint folder) names a
    location every executor can reach; the warehouse folder is the fallback.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    return configured.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable: keep the cluster's folder, set one only when none is set."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{checkpoint_root(spark)}/rdd")
    return spark.sparkContext.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint root for one run's files."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
