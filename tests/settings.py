"""Context managers for overriding config and tracking jobs on the shared Spark session."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def overridden(spark: SparkSession, key: str, value: str | int) -> Iterator[None]:
    """Override a Spark SQL config value for the duration of a ``with`` block."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


@contextmanager
def counting_jobs(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of the Spark jobs run in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        job_ids += sc.statusTracker().getJobIdsForGroup(job_group)
