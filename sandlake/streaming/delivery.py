"""Delivery of a landing folder by size or time, whichever comes first."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from sandlake.streaming.ingest import run_to_end


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Bytes of all files below ``path``."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(folder).getLength()


def deliver(spark: SparkSession, landing: str, start: Callable[[], StreamingQuery], batch_bytes: int = 64 * 1024 * 1024,
            seconds: float = 60.0, poll: float = 5.0, rounds: int | None = None) -> None:
    """Deliver what is in ``landing`` whenever ``batch_bytes`` have come in or ``seconds`` have passed.

    ``start`` starts an ``availableNow`` query whose source takes about
    ``batch_bytes`` at a time.  Each round drains all that is there, one batch right after the
    other, so a backlog is never held up by the clock.  Runs until stopped, or for
    ``rounds`` rounds.
    """
    while rounds is None or rounds > 0:
        begun, size = time.monotonic(), folder_bytes(spark, landing)
        run_to_end(start())
        rounds = None if rounds is None else rounds - 1
        while rounds != 0 and (left := begun + seconds - time.monotonic()) > 0 and folder_bytes(spark, landing) - size < batch_bytes:
            time.sleep(min(poll, left))
