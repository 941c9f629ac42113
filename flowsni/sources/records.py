"""Records of what holds now: the model in use, or the version of a dataset.

Every change is a file of its own, named by its version and complete before it gets that name. The newest one holds.
A run that dies leaves the former record in place. Of two runs that want to replace the same version one is refused,
since a file system does not rename onto an existing name.
"""

from __future__ import annotations

import json
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _file_context(spark: SparkSession, path: str):
    fs = spark.sparkContext._jvm.org.apache.hadoop.fs
    target = fs.Path(path)
    configuration = spark.sparkContext._jsc.hadoopConfiguration()
    return target.getFileSystem(configuration), fs.FileContext.getFileContext(target.toUri(), configuration), fs


def newest_record(spark: SparkSession, folder: str) -> tuple[int, dict | None]:
    """Version and content of the newest record in ``folder``; 0 and None before the first one."""
    files, _, fs = _file_context(spark, folder)
    if not files.exists(fs.Path(folder)):
        return 0, None
    names = [s.getPath().getName() for s in files.listStatus(fs.Path(folder))]
    newest = max((n for n in names if n.startswith("version-")), default=None)
    if newest is None:
        return 0, None
    record = spark.read.text(f"{folder}/{newest}", wholetext=True).first()["value"]
    return int(newest.removeprefix("version-")), json.loads(record)


def add_record(spark: SparkSession, folder: str, record: dict, replaces: int) -> bool:
    """Let ``record`` hold from now on, unless version ``replaces`` is no longer the newest one."""
    files, context, fs = _file_context(spark, folder)
    draft, final = fs.Path(f"{folder}/draft-{uuid.uuid4().hex}"), fs.Path(f"{folder}/version-{replaces + 1:09d}")
    if newest_record(spark, folder)[0] != replaces:
        return False
    stream = files.create(draft, False)
    try:
        stream.write(bytearray(json.dumps(record).encode()))
    finally:
        stream.close()
    gateway = spark.sparkContext._gateway
    no_options = gateway.new_array(getattr(fs, "Options$Rename"), 0)
    try:
        context.rename(draft, final, no_options)
    except Py4JJavaError as error:
        files.delete(draft, False)
        if "FileAlreadyExists" in str(error.java_exception):
            return False
        raise
    return True
