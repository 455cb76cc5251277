"""Session settings the jobs are designed for.

The jobs never set session options themselves; apply these when building
the session (``builder.config(key, value)`` for each) and adjust the sizes
to the cluster.
"""

from __future__ import annotations

# Settings for large inputs (tens of terabytes on hundreds of executors).
CLUSTER_SETTINGS = {
    # Runtime re-planning: coalesces small shuffle partitions, turns joins with
    # a measured-small side into broadcasts, splits skewed join partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # Initial shuffle width; AQE coalesces it down when the data is smaller.
    "spark.sql.shuffle.partitions": "8000",
    # Scan splits of about a quarter gigabyte.
    "spark.sql.files.maxPartitionBytes": "256m",
    # Cohort statistics, bucket offsets and vocabularies are broadcast only
    # when their measured size is below this.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    # Streaming state (one entry per user-month) kept in RocksDB, not the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.session.timeZone": "UTC",
}


def apply(builder, settings: dict[str, str] = CLUSTER_SETTINGS):
    """Return ``builder`` with every setting applied."""
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder
