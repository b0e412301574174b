"""Session settings the library relies on, and the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every paddock job needs; they change semantics, not only speed.
REQUIRED_CONF = {
    # Instants are stored and compared in UTC; calendar dates are derived
    # explicitly with a named zone where needed.
    "spark.sql.session.timeZone": "UTC",
    # Casts of feed values must fail loudly instead of turning into NULL.
    "spark.sql.ansi.enabled": "true",
    # Feed documents sometimes repeat a key; the last value wins.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Sensible defaults for large runs; applied only where the cluster left them unset.
SCALE_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings paddock needs to an existing session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    for key, value in SCALE_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", app_name: str = "paddock", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """Create a session for command-line runs and tests."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**REQUIRED_CONF, **SCALE_DEFAULTS}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    # The cluster's shared folder wins; ``checkpoint_dir`` only fills in when none is named.
    if checkpoint_dir and not spark.conf.get("spark.checkpoint.dir", None) \
            and spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return configure(spark)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and work tables.

    Jobs cut long lineages by writing tables below this folder, so a lost
    executor never forces a recomputation from the raw feed.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for work tables")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the checkpoint root for one job's work tables."""
    return f"{checkpoint_root(spark)}/paddock-{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Write a DataFrame to the shared checkpoint folder and read it back (lineage cut).

    Used where several later steps read the same expensive intermediate: it
    is computed once, and a lost executor re-reads it instead of re-parsing
    the feed.
    """
    spark = df.sparkSession
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint(eager=True)
