"""Session helpers: shared work folders for checkpoints and written tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must point at storage every executor can reach.
    Only a local-mode session without the setting gets a fresh folder of its
    own, which is then registered as the session's checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage for this cluster"
        )
    root = tempfile.mkdtemp(prefix="lapselens-ckpt-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Register the shared checkpoint folder with the SparkContext if needed."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder (survives executor loss)."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def table_path(data_dir: str, name: str) -> str:
    """Path of one Parquet table inside a table folder."""
    return os.path.join(data_dir, f"{name}.parquet")


# Largest size of a derived lookup table that is broadcast, and the rows that
# a table of a few numbers and short names may have for that size.
BROADCAST_MAX_BYTES = 64 * 1024 * 1024
BROADCAST_MAX_ROWS = BROADCAST_MAX_BYTES // 64

_FIXED_WIDTH = (T.NumericType, T.BooleanType, T.DateType, T.TimestampType, T.TimestampNTZType)


def table_bytes(df: DataFrame) -> int:
    """Size of a table in memory: 16 bytes a row, 8 a value, and the length of texts and nested values."""
    size = F.lit(16 + 8 * len(df.columns)).cast("long")
    for field in df.schema.fields:
        if not isinstance(field.dataType, _FIXED_WIDTH):
            size = size + F.coalesce(F.octet_length(F.col(f"`{field.name}`").cast("string")), F.lit(0))
    return df.agg(F.sum(size)).first()[0] or 0


def small_side(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Persist a derived lookup table and broadcast it only if it is provably small.

    The table is cached and measured in one pass (so its lineage runs once),
    and hinted for broadcast when it takes at most ``max_bytes``; larger
    tables are left to an ordinary shuffle join.
    """
    df = df.persist()
    return F.broadcast(df) if table_bytes(df) <= max_bytes else df


_SHIPPED: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per application).

    Operators that run Python on executors (Arrow UDFs, ``mapInPandas``)
    call this; it zips the installed package and registers it with
    ``addPyFile``, which Spark copies to every executor.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="lapselens-pyfiles-")
    archive = os.path.join(out_dir, "lapselens.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
