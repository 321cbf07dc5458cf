"""Session helpers: settings the engine relies on, and shared work folders."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job of this package expects. JSON-LD blocks may repeat a
# key; the last one must count, as browsers and the JSON spec's common
# readers do.
REQUIRED_CONF = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.session.timeZone": "UTC",
}


# Name of the session setting with the number of partitions that captured pages
# are spread over before they are parsed. Unset, they are read as the files are
# split, which suits large inputs; a few small files need it to use all cores.
INPUT_PARTITIONS = "spark.shelfspark.inputPartitions"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the engine depends on to an existing session."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def local_session(app: str = "shelfspark", cores: int = 8, checkpoint_dir: str | None = None) -> SparkSession:
    """A local session for tests and single-machine runs."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")
        .config(INPUT_PARTITIONS, str(cores))
    )
    for key, value in REQUIRED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not checkpoint_root(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return configure(spark)


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf
    return spark.sparkContext.getCheckpointDir()


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for one job's output."""
    root = checkpoint_root(spark)
    if not root:
        raise RuntimeError(
            "no shared work folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir)"
        )
    return f"{root.rstrip('/')}/shelfspark/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write a frame that several branches read once, and read it back.

    This cuts the lineage (a lost executor does not re-run the page parsing)
    and keeps the expensive upstream work from running once per branch.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
