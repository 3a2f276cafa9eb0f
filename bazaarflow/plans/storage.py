"""Where jobs put intermediate and output data, and how they publish it.

Intermediate results that cut lineage go to the cluster's shared checkpoint
folder (``spark.checkpoint.dir``), never to a machine-local temporary folder,
so a lost executor only costs recomputation of a stage.  Output written by a
job goes to a folder given by the caller, or to a fresh folder under the
checkpoint folder when none is given.

Parquet has no multi-table transactions.  A job that changes several tables
writes them to a new version folder and then adds the version to a manifest.
Readers take the newest version that the manifest has, so they see all of a
run's tables or none, and a stopped run leaves the last version as it was.
"""

from __future__ import annotations

import atexit
import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from py4j.protocol import Py4JError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MANIFEST = "_manifest"
#: Of all tables written; takes about a third less room than Spark's default.
COMPRESSION = "zstd"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    Uses the folder already set on the SparkContext, else the
    ``spark.checkpoint.dir`` setting, else a folder in the session's warehouse,
    which executors share as well.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the checkpoint root for one run's output."""
    return f"{checkpoint_root(spark)}/bazaarflow/{purpose}-{uuid.uuid4().hex[:12]}"


_lineage_folders: list[tuple[SparkSession, str]] = []


@atexit.register
def _remove_lineage_folders() -> None:
    """Deletes what ``cut_lineage`` wrote in this process; later reads of its
    tables end with the process."""
    while _lineage_folders:
        spark, folder = _lineage_folders.pop()
        try:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
        except (Py4JError, OSError):  # the JVM has gone before
            return


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared checkpoint folder
    and return the table read back.

    Used where a plan would otherwise evaluate a nondeterministic step (such
    as sampled range partitioning, or ids taken from partition positions)
    twice, or where an iterative plan would grow without bound.  Values are
    fixed once written, so a lost executor only rereads files.  A written
    table is computed once (an eager RDD checkpoint computes its plan a
    second time to write it), and reading it back prunes columns and gives
    adaptive execution real sizes.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/bazaarflow/_lineage/{uuid.uuid4().hex}"
    _lineage_folders.append((spark, path))
    df.write.option("compression", COMPRESSION).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def write_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    mode: str = "overwrite",
) -> None:
    writer = df.write.mode(mode).option("compression", COMPRESSION)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` has a Parquet table."""
    try:
        spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return False
    return True


_MANIFEST_SCHEMA = "version int, table_name string, path string"


def _versions(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.schema(_MANIFEST_SCHEMA).json(f"{root}/{MANIFEST}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def publish(
    spark: SparkSession,
    root: str,
    tables: Mapping[str, DataFrame],
    partition_by: Mapping[str, list[str]] | None = None,
    stored: Mapping[str, str | list[str]] | None = None,
) -> dict[str, str]:
    """Write several tables as the next version of those under ``root``.

    ``stored`` names tables to which the written rows are an addition, with the
    path, or paths, of the rows that they already have; those are not written again.
    Returns each written table's path.  Tables are written side by side, so that
    the last tasks of one don't keep the next waiting.

    The manifest gets the version last, in one file.  A run that stops before
    leaves files that no reader looks at, and the next run overwrites them.
    """
    known = _versions(spark, root)
    version = ((known.agg({"version": "max"}).first()[0] or 0) if known is not None else 0) + 1
    paths = {name: f"{root}/v{version}/{name}" for name in tables}
    with ThreadPoolExecutor() as pool:
        list(pool.map(lambda name: write_table(tables[name], paths[name], (partition_by or {}).get(name)), tables))
    rows = [(version, name, path) for name, path in paths.items()]
    for name, kept in (stored or {}).items():
        rows += [(version, name, path) for path in ([kept] if isinstance(kept, str) else kept)]
    spark.createDataFrame(rows, _MANIFEST_SCHEMA).coalesce(1).write.mode("append").json(f"{root}/{MANIFEST}")
    return paths


def published_paths(spark: SparkSession, root: str) -> dict[str, list[str]]:
    """The paths of each table in the newest complete version under ``root``; none yet, no tables."""
    known = _versions(spark, root)
    if known is None:
        return {}
    newest = known.groupBy("version", "table_name").agg(F.sort_array(F.collect_list("path")).alias("paths")).collect()
    last = max(row.version for row in newest)
    return {row.table_name: row.paths for row in newest if row.version == last}


def read_published(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The newest complete version of the tables under ``root``."""
    paths = published_paths(spark, root)
    if not paths:
        raise FileNotFoundError(f"nothing has been published under {root}")
    return {name: spark.read.parquet(*own) for name, own in paths.items()}


def publish_parts(spark: SparkSession, root: str, name: str, rows: DataFrame, part: str) -> None:
    """Publish ``rows`` as the new content of those parts of table ``name`` in which they lie.

    A part has the rows with one value of ``part``, which isn't stored with them.
    Other parts stay where they are and are not read.
    """
    folder = f"{root}/{uuid.uuid4().hex}"
    write_table(rows, folder, [part])
    values = spark.read.parquet(folder).select(part).distinct().collect()
    parts = {path.rsplit("/", 1)[1]: path for path in published_paths(spark, root).get(name, [])}
    parts.update({f"{part}={value}": f"{folder}/{part}={value}" for (value,) in values})
    publish(spark, root, {}, stored={name: list(parts.values())})
