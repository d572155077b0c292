"""Reading the input tables and choosing where jobs write.

Input tables are Parquet datasets under one folder, one dataset per table
name.  Written zones (landing, raw, errors, processed) go under a work root
on shared storage: the folder the session names in ``spark.checkpoint.dir``,
or the SQL warehouse when that is unset.  Each job run takes a fresh,
uniquely named folder below that root, so runs never collide and nothing
written by another run is ever touched.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RAW_PLAYERS_SCHEMA = (
    "IdPersona string, ApellidosNombre string, Puntos double, EquipoVoleyPlaya string, "
    "processing_date string, Licencia struct<numero:string,federacion:string>, Torneos array<string>"
)
#: Input of one micro-batch at most, so that a backlog is worked off in steps.
BATCH_BYTES = 10 * 2 ** 30


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``root``."""
    return spark.read.parquet(table_path(root, name))


def needs_spread(df: DataFrame) -> bool:
    """True when fewer splits of a batch scan hold rows than the cluster has cores.

    A file is split by its bytes but read by its row groups, so most splits of a file with a single one are empty.
    """
    filled = df.select(F.spark_partition_id().alias("split")).distinct().count()
    return filled < df.sparkSession.sparkContext.defaultParallelism


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster's cores when the scan yields fewer filled splits than cores.

    Per-record decoding is CPU-bound; a table stored in few row groups
    would otherwise be decoded by few tasks.  Tables with
    at least as many filled splits as cores are left as they are (no shuffle).
    A micro-batch of a stream holds only part of a table, often a single file,
    so streams are always spread.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.isStreaming or needs_spread(df) else df


def stream_table(spark: SparkSession, root: str, name: str, schema: str, max_files: int | None = None,
                 max_bytes: int = BATCH_BYTES) -> DataFrame:
    """The Parquet table ``name`` under ``root`` as a streaming source with a declared schema.

    A micro-batch takes at most ``max_files`` files if that is given, else about ``max_bytes``.
    """
    reader = spark.readStream.schema(schema).option("basePath", root)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    else:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes))
    # A pattern with a single choice: a stream reads a lone file only through a pattern.
    return reader.parquet(f"{root.rstrip('/')}/{{{name}.parquet}}")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and written zones.

    Uses the session's ``spark.checkpoint.dir`` when set; otherwise the SQL
    warehouse, which is registered as the checkpoint folder as well.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return str(jdir.get()).rstrip("/")
    root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    spark.sparkContext.setCheckpointDir(root)
    return root


def folder_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists, on whichever file system it names."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/sandlake/{job}/{uuid.uuid4().hex}"
