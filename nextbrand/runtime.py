"""Session-level helpers: shared work folders, restartable steps, versions of the input.

Rules kept here so every job follows them:

* Written intermediate results go under the shared folder the cluster names in
  ``spark.checkpoint.dir``. Only a local-mode session without that setting gets
  a private temporary folder.
* Steps that must survive a restart write into a fresh attempt folder and then
  publish a small marker naming it; a rerun reuses a published attempt and
  never deletes anything.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for written intermediate data.

    Uses ``spark.checkpoint.dir`` (or a directory set on the SparkContext). Only a
    local-mode session without one gets a private temporary folder, and it is
    registered as the checkpoint directory so ``checkpoint()`` works too.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="nextbrand-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared root for one run of ``name``."""
    return f"{checkpoint_root(spark)}/nextbrand/{name}/run-{uuid.uuid4().hex}"


_MARKER_SCHEMA = T.StructType([T.StructField("attempt", T.StringType())])


def published_attempt(spark: SparkSession, step_folder: str) -> str | None:
    """The attempt folder a finished step published, or None if it never finished.

    Each marker has a folder of its own, so one that a stop cut short holds no row and blocks nothing.
    """
    try:
        rows = spark.read.schema(_MARKER_SCHEMA).json(f"{step_folder}/_published/*").where("attempt IS NOT NULL").collect()
    except AnalysisException:
        return None
    return min((r["attempt"] for r in rows), default=None)


def publish_attempt(spark: SparkSession, step_folder: str, attempt: str) -> None:
    """Mark a step finished by writing a one-row marker that names its attempt folder."""
    marker = f"{step_folder}/_published/{uuid.uuid4().hex}"
    spark.createDataFrame([(attempt,)], _MARKER_SCHEMA).coalesce(1).write.json(marker)


def restart_root(spark: SparkSession) -> str:
    """The folder in which later applications find the finished steps of earlier ones.

    ``spark.checkpoint.dir`` as it is set: the folder that Spark makes below it for
    checkpoints belongs to one application only.
    """
    return (spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)).rstrip("/")


def input_version(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the paths, sizes and change times of all files of some tables."""
    facts = ["path", "length", F.col("modificationTime").cast("string")]
    # Combined where the listing is, whatever the number of files and their order.
    digests = [F.bit_xor(F.xxhash64(F.lit(salt), *facts)) for salt in (0, 1)]
    found = spark.read.format("binaryFile").load(paths).agg(F.count(F.lit(1)), *digests).first()
    return hashlib.sha256(repr((sorted(paths), *found)).encode()).hexdigest()[:20]


def new_attempt(step_folder: str) -> str:
    return f"{step_folder}/attempt-{uuid.uuid4().hex}"


def materialize(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh shared folder and read it back, cutting its lineage."""
    path = fresh_folder(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
