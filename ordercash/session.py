"""Session construction and the shared checkpoint location."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

# Settings every job relies on. AQE re-plans joins and coalesces shuffle
# partitions at runtime; skew-join splitting covers hot customers and items.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(app: str = "ordercash", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the library's defaults applied.

    On a cluster, leave ``master`` unset so spark-submit decides; extra
    settings (shuffle partitions, file split size) go in ``conf``.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    The cluster names it in ``spark.checkpoint.dir``; that setting wins. A
    session that runs in one process (``local[...]``, as in tests) may leave
    it unset and gets a fresh folder. A cluster without the setting is an
    error: executors do not see a folder that only the driver's machine has.
    """
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not path:
        if context.master != "local" and not context.master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        path = tempfile.mkdtemp(prefix="ordercash-ckpt-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(path)
    return path


ROW_KEY = "row_key"


def stage_path(spark: SparkSession, name: str) -> str:
    """A new path for one table or file set of this run in the shared folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder as Parquet and read back.

    Cuts lineage like a checkpoint, and also tells Spark the table's real
    size, so that a later join broadcasts it only when it is small.
    """
    path = stage_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_keys(df: DataFrame) -> DataFrame:
    """``df`` with a number of its own for each row in ``row_key``.

    The numbers are written, since they could differ each time they are
    worked out. A table that has the column already is returned as it is.
    """
    return df if ROW_KEY in df.columns else staged(df.withColumn(ROW_KEY, F.monotonically_increasing_id()), "keyed")
