"""Helpers for storing intermediate tables in a shared folder and running independent jobs concurrently."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

_MAX_CONCURRENT_ACTIONS = 16
_FALLBACK_LOCK = threading.Lock()


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location on any storage Spark can access."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def resolve_listed_file(
    spark: SparkSession, file_uri: str
) -> tuple[JavaObject, JavaObject]:
    """Decode a percent-encoded file URI listed by Spark and pass it to :func:`resolve_hadoop_path`."""
    return resolve_hadoop_path(spark, unquote(file_uri))


def read_small_file(spark: SparkSession, path: str) -> str:
    """Read an entire file as text."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a text file atomically, so that readers never see a partial write."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}")
    stream = filesystem.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not filesystem.rename(temp_path, hadoop_path):
        # Some filesystems require an explicit OVERWRITE option to replace an existing file.
        hadoop = spark._jvm.org.apache.hadoop.fs
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        hadoop.FileContext.getFileContext(
            filesystem.getUri(), filesystem.getConf()
        ).rename(temp_path, hadoop_path, options)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors reach: ``spark.checkpoint.dir``, which a cluster must set."""
    if folder := spark.conf.get("spark.checkpoint.dir", None):
        return folder.rstrip("/")
    sc = spark.sparkContext
    with _FALLBACK_LOCK:
        if sc.getCheckpointDir() is None:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that every executor can reach"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="rosterpost-"))
        return sc.getCheckpointDir()


def get_library_folder(spark: SparkSession) -> str:
    """Return this library's subfolder of the shared folder."""
    return f"{get_shared_folder(spark)}/rosterpost"


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{get_library_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def create_temp_folder(spark: SparkSession, prefix: str) -> str:
    """Create a temporary folder inside the shared folder, to be deleted when the application exits."""
    folder = new_folder_path(spark, prefix)
    filesystem, hadoop_path = resolve_hadoop_path(spark, folder)
    filesystem.mkdirs(hadoop_path)
    filesystem.deleteOnExit(hadoop_path)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to temporary Parquet files, which survive executor loss, and read it back."""
    spark = df.sparkSession
    folder = create_temp_folder(spark, "table")
    df.write.mode("append").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def with_settings(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Bind the DataFrame to a copy of its session with these settings, leaving concurrent jobs unaffected."""
    spark = df.sparkSession
    view_name = f"rosterpost_{uuid.uuid4().hex}"
    session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        **settings,
    }.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
