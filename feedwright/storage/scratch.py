"""Scratch storage for intermediate results that must survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, suppress

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from feedwright.storage.files import resolve_filesystem, safe_join

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_scratch_root(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if checkpoint_dir is None and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="feedwright-"))
    return sc.getCheckpointDir()


def new_scratch_folder(
    spark: SparkSession, purpose: str, parent: str | None = None
) -> str:
    """Return a unique folder location under ``parent``, which defaults to the scratch root."""
    return safe_join(parent or get_scratch_root(spark), f"{purpose}-{uuid.uuid4().hex}")


@contextmanager
def passing_folder(
    spark: SparkSession, purpose: str, parent: str | None = None
) -> Iterator[str]:
    """Create a temporary folder at a ``new_scratch_folder`` location and delete it on exit."""
    folder = new_scratch_folder(spark, purpose, parent)
    filesystem, path = resolve_filesystem(folder)
    filesystem.create_dir(path)
    try:
        yield folder
    finally:
        with suppress(OSError):
            filesystem.delete_dir(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the scratch root."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(
    df: DataFrame, metrics: Sequence[Column]
) -> tuple[DataFrame, list]:
    """Checkpoint ``df`` and return it with the values of the aggregate ``metrics``, observed without an extra job."""
    observation = Observation()
    metrics_by_name = {
        f"measure_{index}": metric for index, metric in enumerate(metrics)
    }
    checkpointed_df = checkpoint(
        df.observe(
            observation,
            *(metric.alias(name) for name, metric in metrics_by_name.items()),
        )
    )
    metric_values = observation.get
    return checkpointed_df, [metric_values[name] for name in metrics_by_name]


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet under ``folder``, which defaults to the scratch root, and read it back.

    Unlike ``checkpoint``, this allows column pruning downstream and gives the planner accurate size statistics.
    """
    spark = df.sparkSession
    location = f"{folder or get_scratch_root(spark)}/rows-{uuid.uuid4().hex}"
    df.write.parquet(location)
    return spark.read.schema(df.schema).parquet(location)
