"""A SparkSession with the settings these jobs are written for.

On a cluster the session comes from the platform; ``configure`` only fills in
what is unset. Adaptive execution re-plans joins and partition counts from the
sizes measured at runtime, splits skewed join partitions, and coalesces small
shuffle partitions, which is what lets the jobs run unchanged from a laptop to
a large cluster.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the defaults the jobs rely on where the session leaves them unset."""
    for key, value in DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "grantline") -> SparkSession:
    """A local session for development and tests (no web UI, small shuffles).

    A checkpoint folder is created only when the session has none.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.session.timeZone", "UTC")
    )
    active = SparkSession.getActiveSession()
    if active is None or not active.sparkContext.getConf().get("spark.checkpoint.dir", None):
        builder = builder.config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="grantline-ckpt-"))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def together(jobs: Iterable[Callable[[], object]], most: int = 8) -> list:
    """The results of independent jobs, in order, submitted at once so that small ones don't leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=most) as pool:
        return [running.result() for running in [pool.submit(job) for job in jobs]]
