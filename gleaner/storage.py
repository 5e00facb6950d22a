"""Store intermediate results on durable storage shared by all executors."""

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if current_dir and (
        configured_dir is None or _is_subpath(spark, current_dir, configured_dir)
    ):
        return current_dir
    if configured_dir is None and sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="gleaner-"))
    return sc.getCheckpointDir()


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly compute ``rows`` and return a DataFrame backed by a reliable checkpoint."""
    checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, giving Spark accurate size statistics.

    Slightly slower than ``materialize``, but suited to iterative algorithms. A checkpoint
    inherits its plan's size estimate, and joins multiply estimates, so the number of digits
    would double on every iteration until planning takes longer than execution.
    """
    path = f"{create_scratch_dir(rows.sparkSession, 'pass')}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_and_release(rows: DataFrame) -> DataFrame:
    """Run ``materialize_as_table`` with shuffle file cleanup enabled, for large shuffles.

    Spark otherwise keeps shuffle files on executor disks until their plan is garbage-collected.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize_as_table(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory on shared storage that is deleted when the application exits."""
    scratch_dir = f"{checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex}"
    filesystem, path = resolve_hadoop_path(spark, scratch_dir)
    filesystem.mkdirs(path)
    filesystem.deleteOnExit(path)
    return scratch_dir


def get_hadoop_conf(spark: SparkSession):
    """Return the Hadoop ``Configuration`` that the session uses for file I/O."""
    return spark._jsparkSession.sessionState().newHadoopConf()


def glob_escape(location: str) -> str:
    """Escape Hadoop glob characters so that ``location`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)


def resolve_hadoop_path(spark: SparkSession, location: str):
    """Resolve ``location`` to its Hadoop ``FileSystem`` and qualified ``Path``, as Spark does."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    filesystem = path.getFileSystem(get_hadoop_conf(spark))
    return filesystem, filesystem.makeQualified(path)


def validate_output_paths(spark: SparkSession, source: str, *outputs: str) -> None:
    """Raise ``ValueError`` if overwriting any of ``outputs`` would delete ``source``."""
    for output in outputs:
        if _is_subpath(spark, source, output):
            raise ValueError(
                f"The input {source} lies inside the output folder {output}"
            )


def _is_subpath(spark: SparkSession, location: str, directory: str) -> bool:
    child, parent = (
        resolve_hadoop_path(spark, p)[1].toString().rstrip("/")
        for p in (location, directory)
    )
    return f"{child}/".startswith(f"{parent}/")
