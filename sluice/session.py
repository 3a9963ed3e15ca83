"""Session settings the operators rely on."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job needs for correct results: instants are rendered in UTC,
# and JSON objects with a repeated key keep the last occurrence (as
# JavaScript's JSON.parse does) instead of being rejected.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Settings for performance at scale.  Adaptive execution re-plans joins and
# coalesces small shuffle partitions at run time and splits skewed partitions.
TUNING_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the operators need to a session and return it."""
    for key, value in {**TUNING_CONF, **REQUIRED_CONF}.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", app_name: str = "sluice", shuffle_partitions: int = 8,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the required settings and no web UI."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**TUNING_CONF, **REQUIRED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def shared_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names.

    A session that names none gets a temporary folder, which suits a single machine only.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = tempfile.mkdtemp(prefix="checkpoints-")
        spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, for a job that reads it several times or builds on it in a loop.

    The rows are written as Parquet to the shared checkpoint folder and read back, which cuts the lineage: later
    stages neither repeat the work nor carry its plan, and a lost executor does not force a recompute.  Writing
    Parquet computes the rows once, where an RDD checkpoint computes them for the job and again for its file.
    The files go with ``release``, or else when the session's JVM ends, since lazy results may read them until then.
    """
    spark = df.sparkSession
    path = f"{shared_checkpoint_dir(spark).rstrip('/')}/materialized/{uuid.uuid4().hex}"
    df.write.parquet(path)
    written = spark._jvm.org.apache.hadoop.fs.Path(path)
    written.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(written)
    kept = spark.read.schema(df.schema).parquet(path)
    kept.materialized = written
    return kept


def release(*made: DataFrame) -> None:
    """Delete the files of tables that ``materialize`` returned and that nothing will read again."""
    for df in made:
        df.materialized.getFileSystem(df.sparkSession._jsc.hadoopConfiguration()).delete(df.materialized, True)
