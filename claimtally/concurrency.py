"""Concurrent submission of independent Spark jobs, so that small jobs can share the cluster."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


class JobPool(ThreadPoolExecutor):
    """A thread pool whose Spark jobs inherit the caller's job group, tags, scheduler pool and work folder."""

    def __init__(self, spark: SparkSession, max_workers: int = 8):
        super().__init__(max_workers)
        self._spark = spark

    def submit(self, func: Callable, /, *args, **kwargs) -> Future:
        return super().submit(
            copy_context().run,
            inheritable_thread_target(self._spark)(func),
            *args,
            **kwargs,
        )
