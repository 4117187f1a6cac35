"""Spark session setup for tests, and a helper for running small queries concurrently."""

from collections.abc import Callable, Hashable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

_MAX_CONCURRENT_QUERIES = 6


def create_local_session(checkpoint_dir: Path) -> SparkSession:
    """Create a local session in a DST time zone to catch results that depend on the time zone.

    The JIT compiler favours fast compilation over full optimisation, which suits many short jobs.
    """
    jvm_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    )
    return (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.checkpoint.dir", str(checkpoint_dir))
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", jvm_options)
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "4000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "OFF")
        .getOrCreate()
    )


@contextmanager
def side_by_side(
    spark: SparkSession,
    work: Callable[[SparkSession, Hashable], object],
    cases: Iterable[Hashable],
) -> Iterator[dict[Hashable, Future]]:
    """Run ``work`` on all cases concurrently in separate sessions; yield futures keyed by case."""
    pool = ThreadPoolExecutor(_MAX_CONCURRENT_QUERIES)
    try:
        yield {case: pool.submit(work, spark.newSession(), case) for case in cases}
    finally:
        pool.shutdown(cancel_futures=True)
