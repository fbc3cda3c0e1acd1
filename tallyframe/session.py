"""Where jobs keep checkpoints and intermediate tables.

Jobs that must survive lost executors or restarts write to the shared folder
that the cluster names in ``spark.checkpoint.dir``. The session owner sets it;
the library only reads it.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.utils import is_remote


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's shared checkpoint folder, or None when none is set.

    Read from the session configuration first, so that it also works where no
    SparkContext is reachable from Python (Spark Connect).
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base and not is_remote():
        base = spark.sparkContext.getCheckpointDir()
    return base.rstrip("/") if base else None


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session."""
    base = checkpoint_dir(spark)
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return base


def new_dir(spark: SparkSession, name: str) -> str:
    """A fresh path under the shared folder for this run's output named ``name``."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def stable_dir(spark: SparkSession, name: str, *keys: str) -> str:
    """A path under the shared folder that is the same on every run with the same keys.

    Streaming jobs keep their progress there, so that a restarted job resumes.
    """
    digest = hashlib.sha1("\x00".join(keys).encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/{name}-{digest}"


#: Far beyond any real age. Spark's file streams otherwise skip, without a word, files
#: that land later than the newest one taken but carry a time a week older.
ANY_FILE_AGE = "36500d"


def read_committed(spark: SparkSession, result: str, checkpoint: str, schema: StructType) -> DataFrame | None:
    """The table a stream has written to ``result``, or None if it never had any input.

    Raises RuntimeError if the table is gone although ``checkpoint`` records
    finished batches, because those rows would not be read again.
    """
    try:
        return spark.read.schema(schema).parquet(result)
    except AnalysisException as missing:
        try:
            finished = not spark.read.text(f"{checkpoint}/commits").isEmpty()
        except AnalysisException:
            finished = False
        if finished:
            raise RuntimeError(
                f"the stream's result {result} is missing, but {checkpoint} records finished batches; "
                "restore the result, or remove both to start again"
            ) from missing
        return None


def durable(df: DataFrame) -> DataFrame:
    """Materialise a small intermediate that many later passes read, and cut its lineage.

    It is written to the session's shared checkpoint folder, so a lost executor
    costs a re-read of the small table rather than a repeat of the scan that
    built it. Without a checkpoint folder it is kept in memory instead.
    """
    spark = df.sparkSession
    # checkpoint() writes where the SparkContext points; under Spark Connect the
    # server's context follows the session setting.
    target = checkpoint_dir(spark) if is_remote() else spark.sparkContext.getCheckpointDir()
    if target:
        return df.checkpoint(eager=True)
    return df.persist()
