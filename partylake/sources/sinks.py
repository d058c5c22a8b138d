"""Sinks: appending with schema evolution, replacing tables, JSON exports and SQL over layers."""

from __future__ import annotations

import os
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partylake.session import new_work_dir

VERSIONS = "version int, folder string"


def create_or_append(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Create the table at ``path`` or append to it; readers merge evolved schemas."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_merged(spark: SparkSession, path: str) -> DataFrame:
    """Read a table whose appends added columns over time."""
    return spark.read.option("mergeSchema", "true").parquet(path)


def replace_table(df: DataFrame, root: str) -> DataFrame:
    """Makes ``df`` the whole content of the table at ``root`` and reads it back.

    The rows go to a folder of their own, which then becomes the current one,
    so readers see the old or the new table, never a part of it, and a write
    that stops midway changes nothing.  Folders of earlier versions stay until
    their owner removes them.
    """
    spark = df.sparkSession
    version = _current_version(spark, root)[0] + 1
    folder = f"{root}/version-{version}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(folder)
    spark.createDataFrame([(version, folder)], VERSIONS).coalesce(1).write.mode("append").parquet(f"{root}/versions")
    return spark.read.parquet(folder)


def current_table(spark: SparkSession, root: str) -> DataFrame:
    """The table at ``root`` as the last ``replace_table`` left it, in whichever session that was."""
    version, folder = _current_version(spark, root)
    if not version:
        raise ValueError(f"no table has been written to {root}")
    return spark.read.parquet(folder)


def _current_version(spark: SparkSession, root: str) -> tuple[int, str]:
    if not path_exists(spark, f"{root}/versions"):
        return 0, ""
    last = spark.read.schema(VERSIONS).parquet(f"{root}/versions").agg(F.max(F.struct("version", "folder"))).first()[0]
    return (last["version"], last["folder"]) if last else (0, "")


def json_export(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Overwrite a JSON-lines export of (nested) rows, optionally one folder per key."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(path)


def register_layers(layers: dict[str, DataFrame]) -> None:
    """Register layer outputs as temporary views for SQL."""
    for name, df in layers.items():
        df.createOrReplaceTempView(name)


def sql_over_layers(spark: SparkSession, layers: dict[str, DataFrame], sql: str) -> DataFrame:
    """Register the layers and run a SQL query over them."""
    register_layers(layers)
    return spark.sql(sql)


def stored(df: DataFrame, job: str) -> DataFrame:
    """Writes a frame below the shared checkpoint folder and reads it back.

    The stored copy cuts lineage, is not computed twice and survives lost
    executors.
    """
    path = new_work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_once(spark: SparkSession, path: str, text: str) -> bool:
    """Creates a small file unless it exists: of several writers exactly one gets True, and readers see it whole.

    The text is written to a hidden file first, which then takes the name in
    one step that fails if the name is taken.
    """
    hadoop, conf = spark._jvm.org.apache.hadoop.fs, spark._jsc.hadoopConfiguration()
    target = hadoop.Path(path)
    fs = target.getFileSystem(conf)
    target = fs.makeQualified(target)
    if target.toUri().getScheme() == "file":  # renaming a local file would replace the other
        return _create_local(target.toUri().getPath(), text)
    draft = hadoop.Path(target.getParent(), f".{target.getName()}-{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    out.write(bytearray(text.encode()))
    out.close()
    try:
        options = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
        hadoop.FileContext.getFileContext(target.toUri(), conf).rename(draft, target, options)
        return True
    except Py4JJavaError:
        if fs.exists(target):
            return False
        raise
    finally:
        fs.delete(draft, False)


def _create_local(path: str, text: str) -> bool:
    folder, name = os.path.split(path)
    os.makedirs(folder, exist_ok=True)
    draft = f"{folder}/.{name}-{uuid.uuid4().hex}"
    with open(draft, "x", encoding="utf-8") as out:
        out.write(text)
    try:
        os.link(draft, path)
        return True
    except FileExistsError:
        return False
    finally:
        os.remove(draft)


def path_exists(spark: SparkSession, path: str) -> bool:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hadoop_path)
