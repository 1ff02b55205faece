"""Where jobs keep what they write: the cluster's shared checkpoint folder.

Jobs never invent a machine-local folder. They read ``spark.checkpoint.dir``
from the session (a shared file system on a cluster) and create their own
uniquely named sub-folders beneath it.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Returns the session's checkpoint folder, applying ``spark.checkpoint.dir`` if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def workspace_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (not Spark's per-app sub-folder)."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir"
    )
    if configured:
        return configured.rstrip("/")
    return ensure_checkpoint_dir(spark).rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; nothing else writes there."""
    return f"{workspace_root(spark)}/shoplens/{job}-{uuid.uuid4().hex[:12]}"


def write_partitioned(df: DataFrame, path: str, mode: str, partition_col: str = "event_date",
                      dynamic: bool = False, gathered: bool = False) -> None:
    """Writes ``df`` as Parquet partitioned by ``partition_col``.

    ``mode`` is a Spark save mode: ``errorifexists`` fails when the table
    exists, ``overwrite`` replaces it. With ``dynamic`` an overwrite replaces
    only the partitions present in ``df``. Rows that come from a table with the
    same partitions are ``gathered`` already and aren't shuffled again.
    """
    # Rebalancing on the partition column gathers each partition's rows into
    # few tasks (few files per partition); adaptive execution splits a very
    # large partition across tasks instead of leaving it to one.
    writer = (df if gathered else df.hint("rebalance", partition_col)).write.mode(mode).partitionBy(partition_col)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store...)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def _sql_literal(value) -> str:
    if isinstance(value, dt.date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, int):
        return str(value)
    raise TypeError(f"unsupported partition value {value!r}")


def empty_partitions(spark: SparkSession, path: str, partition_col: str, values: list) -> None:
    """Replaces the given partitions of the Parquet table at ``path`` with nothing.

    A dynamic overwrite replaces only partitions it writes rows to, so a
    partition whose rows all went away is emptied by a static
    ``INSERT OVERWRITE ... PARTITION`` of an empty query instead. The table is
    registered for this under a unique name (external: dropping the name
    leaves the data) and unregistered afterwards.
    """
    if not values:
        return
    schema = spark.read.parquet(path).schema
    data_cols = [f for f in schema.fields if f.name != partition_col]
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    empty = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in data_cols)
    name = f"shoplens_refresh_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE TABLE {name} ({ddl}) USING parquet PARTITIONED BY (`{partition_col}`) LOCATION '{path}'")
    try:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        for value in values:
            spark.sql(
                f"INSERT OVERWRITE TABLE {name} PARTITION (`{partition_col}` = {_sql_literal(value)}) "
                f"SELECT {empty} WHERE false"
            )
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
