"""Stored tables: Parquet folders under one store root, replaced whole or part by part.

Writing a stage's output cuts its lineage: later stages read the files, so a
lost executor costs a re-read, not a recomputation of every step before it.

Rows are only ever added. Each write is a numbered run in a folder of its own,
and counts once a small log beside the rows names it: either for the whole
table, or for some parts of it, such as competitions. Readers take each part
from the last run that wrote it. So a write that dies half way changes
nothing, parts that did not change keep their files, and nothing is deleted.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from fixturecast.operators.keys import left_join
from fixturecast.session import ensure_checkpoint_dir

# The keys that name a part; NULL stands for all values.
PARTS = {"competition": "string", "season": "bigint"}
# A task keeps a file open for each of so many seasons, and need not sort its rows to write them one by one.
OPEN_FILES = ("spark.sql.maxConcurrentOutputFileWriters", "16")
LOG_SCHEMA = ", ".join(f"{k} {t}" for k, t in PARTS.items()) + ", run bigint, made_from bigint, columns string"


def table_path(store: str, name: str) -> str:
    return f"{store.rstrip('/')}/{name}"


def filesystem(spark: SparkSession, path: str):
    """Hadoop's file system of a path, and the path as it wants it."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def store_step(rows: DataFrame, name: str) -> DataFrame:
    """Writes a step of an iteration to a new table in the shared folder and reads it back.

    It is worked out once, and a lost executor costs no earlier step.
    """
    path = f"{ensure_checkpoint_dir(rows.sparkSession).rstrip('/')}/steps/{name}-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def read_log(spark: SparkSession, store: str, name: str) -> DataFrame | None:
    """One row for each part that a run wrote, or None if there is no such table."""
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(f"{table_path(store, name)}/log/*")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def newest_run(spark: SparkSession, store: str, name: str) -> int | None:
    """The number of the last write of the table, or None; later writes have greater numbers."""
    log = read_log(spark, store, name)
    return None if log is None else log.agg(F.max("run")).first()[0]


def exists(spark: SparkSession, store: str, name: str) -> bool:
    return read_log(spark, store, name) is not None


def replace_table(
    df: DataFrame,
    store: str,
    name: str,
    skip_empty: bool = False,
    partition_by: list[str] | None = None,
    parts: DataFrame | None = None,
    made_from: int | None = None,
) -> bool:
    """Replaces table ``name`` with ``df``; returns whether it was written.

    With ``skip_empty``, an input without rows leaves the table as it is.
    With ``parts`` (rows of competition, or competition and season), ``df``
    replaces the rows of those parts alone; a part without rows in ``df`` is
    empty afterwards. A whole replacement may have other columns than the
    last one. Facts with a ``season`` column are partitioned by it unless
    ``partition_by`` says otherwise, so a reader of one season lists only that
    season's files. ``made_from`` notes the run of the table that ``df`` was
    worked out from (see ``newest_run``).
    """
    if skip_empty and df.isEmpty():
        return False
    if partition_by is None:
        partition_by = ["season"] if "season" in df.columns else []
    spark, run = df.sparkSession, time.time_ns()
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    before = spark.conf.get(OPEN_FILES[0])
    spark.conf.set(*OPEN_FILES)
    try:
        writer.parquet(f"{table_path(store, name)}/rows/run={run}")
    finally:
        spark.conf.set(OPEN_FILES[0], before)
    written = spark.range(1).select() if parts is None else parts.distinct()
    log = written.select(
        *[(F.col(k) if k in written.columns else F.lit(None)).cast(t).alias(k) for k, t in PARTS.items()],
        F.lit(run).alias("run"), F.lit(made_from).cast("bigint").alias("made_from"), F.lit(df.schema.json()).alias("columns"),
    )
    log.coalesce(1).write.mode("errorifexists").parquet(f"{table_path(store, name)}/log/{run}")
    return True


def read_stored(spark: SparkSession, store: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Reads a stored table as it is now; ``columns`` restores the column order."""
    log = read_log(spark, store, name)
    if log is None:
        raise FileNotFoundError(f"no table {name!r} in {store}")
    writes = log.groupBy("run").agg(
        F.max(F.col("competition").isNull()).alias("whole"), F.count("season").alias("seasons"), F.max("columns").alias("columns")
    ).orderBy("run").collect()  # one row for each write
    first = max((n for n, w in enumerate(writes) if w.whole), default=0)
    later = writes[first + 1 :] if writes[first].whole else writes
    root = f"{table_path(store, name)}/rows"
    # The written schema: folder names don't tell a column's type.
    schema = StructType.fromJson(json.loads(writes[-1].columns)).add("run", LongType())
    df = spark.read.schema(schema).option("basePath", root).parquet(*[f"{root}/run={w.run}" for w in writes[first:]])
    if later:
        keys = ["competition", "season"] if any(w.seasons for w in later) else ["competition"]
        current = log.where(F.col("run") >= later[0].run).groupBy(*keys).agg(F.max("run").alias("current_run"))
        df = left_join(df, current, keys).where(F.col("run") == F.coalesce("current_run", F.lit(writes[first].run)))
    names = [f.name for f in schema if f.name != "run"]
    return df.select(*(columns or names))
