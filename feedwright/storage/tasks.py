"""Helpers for distributing file operations across the cluster and running independent jobs in threads."""

import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# The maximum workload per task, and the minimum that justifies starting another task on an idle core.
BYTES_PER_TASK, FILES_PER_TASK = 128 << 20, 5_000
MIN_BYTES_PER_TASK = 1 << 20
MIN_FILES_PER_TASK = 16
MAX_CONCURRENT_JOBS = 8

Result = TypeVar("Result")


def per_file_udf(func: Callable, result_type: pa.DataType) -> Callable[..., Column]:
    """Wrap a function that processes one file as an Arrow UDF for a DataFrame with one row per file."""

    @F.arrow_udf(from_arrow_type(result_type))
    def handle_files(*columns: pa.Array) -> pa.Array:
        results = [func(*(value.as_py() for value in args)) for args in zip(*columns)]
        return pa.array(results, result_type)

    # The UDF performs file I/O, so the optimizer must not duplicate or reorder calls to it.
    return handle_files.asNondeterministic()


def repartition_files(
    files_df: DataFrame,
    partition_cols: Iterable[str],
    file_count: int,
    size_bytes: int = 0,
) -> DataFrame:
    """Repartition a file listing based on the number of files and their total size.

    By default Spark would size partitions by the listing itself, which is tiny compared with the files it refers to.
    """
    required_tasks = max(file_count / FILES_PER_TASK, size_bytes / BYTES_PER_TASK)
    max_useful_tasks = max(
        file_count / MIN_FILES_PER_TASK, size_bytes / MIN_BYTES_PER_TASK
    )
    num_partitions = math.ceil(
        max(
            required_tasks,
            min(
                max_useful_tasks, files_df.sparkSession.sparkContext.defaultParallelism
            ),
        )
    )
    return (
        files_df.repartition(num_partitions, *partition_cols)
        if min(num_partitions, file_count) > 1
        else files_df
    )


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent jobs in a thread pool, waiting for all of them before raising the first failure."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
