"""Session helpers: recommended settings and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import threading

from pyspark.sql import SparkSession

# Settings the jobs are tuned for. AQE re-plans joins from runtime sizes,
# coalesces small shuffle partitions and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Size shuffle partitions by bytes rather than by the initial count.
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(app_name: str = "strata", master: str | None = None,
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    On a cluster, leave ``master`` unset and pass ``spark.checkpoint.dir``
    pointing at a shared folder.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    settings["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_recommended_conf(spark: SparkSession) -> None:
    """Switch on AQE and skew-join splitting for the current session."""
    for key, value in RECOMMENDED_CONF.items():
        if key == "spark.sql.session.timeZone":
            continue
        spark.conf.set(key, value)


_CHECKPOINT_LOCK = threading.Lock()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    The setting is read from the session. Only a local-mode session without
    one gets a fresh private folder; a cluster session must name a shared
    folder, because executors cannot see a machine-local path.
    """
    with _CHECKPOINT_LOCK:
        return _checkpoint_dir(spark)


def _checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="strata-checkpoint-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
