"""Writers for files with names of our choosing: JSON documents and staged audio.

Spark's own writers pick part-file names, but each recording's documents and mono
audio need exact names. These writers run on the executors and reach local, shared and
object storage through ``pyarrow.fs``. Each file is written under a temporary name in the
target folder and then moved over the final name, so a retried task never leaves a
half-written file and a rerun overwrites older output.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import groupby

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def resolved(spark: SparkSession, path: str) -> str:
    """The full address of ``path`` as Spark reads it: one without a scheme lies in the cluster's default storage.

    Executors cannot ask Spark, so paths are completed on the driver before they are sent out.
    """
    sc = spark.sparkContext
    place = sc._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(sc._jsc.hadoopConfiguration()).makeQualified(place).toString()


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of an address, and the path inside it."""
    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path.removeprefix("file:")


@contextmanager
def new_file(files: fs.FileSystem, path: str) -> Iterator:
    """A stream whose content appears as ``path`` when it is complete."""
    folder = posixpath.dirname(path)
    files.create_dir(folder, recursive=True)
    waiting = f"{folder}/.{uuid.uuid4().hex}.tmp"
    with files.open_output_stream(waiting) as out:
        yield out
    files.move(waiting, path)


def write_binary_files(named: DataFrame, directory: str, name_col: str = "name", data_col: str = "content") -> None:
    """Write each row's bytes to ``directory/<name>``, replacing an older file."""
    directory = resolved(named.sparkSession, directory)

    def write(rows) -> None:
        files, root = file_system(directory)
        for row in rows:
            with new_file(files, f"{root}/{row[name_col]}") as out:
                out.write(bytes(row[data_col]))

    named.select(name_col, data_col).foreachPartition(write)


def write_documents(parts: DataFrame, directory: str, names: DataFrame | None = None, opening: str = "[",
                    between: str = ",", closing: str = "]") -> None:
    """Write documents, JSON arrays by default, from ordered parts, never holding a whole one in memory.

    ``parts`` has (recording_id, file_name, part, frag): the items of one block of a
    document, without brackets, ``part`` giving their order. ``names`` may list further
    (recording_id, file_name) whose document is empty (``[]``) without parts. The parts of a file
    meet sorted in one task, which streams them into it. Recordings that share a file name
    are written one after the other, so the file holds the last one by id as a whole
    (``operators.documents.shared_file_names`` lists them).
    """
    directory = resolved(parts.sparkSession, directory)
    rows = parts.select("recording_id", "file_name", F.col("part").cast("long").alias("part"), "frag")
    if names is not None:
        none = names.select("recording_id", "file_name", F.lit(-1).cast("long").alias("part"), F.lit(None).cast("string").alias("frag"))
        rows = rows.unionByName(none.distinct())

    def write(rows) -> None:
        files, root = file_system(directory)
        for (_, name), document in groupby(rows, key=lambda r: (r["recording_id"], r["file_name"])):
            with new_file(files, f"{root}/{name}") as out:
                out.write(opening.encode())
                fragments = (row["frag"] for row in document if row["frag"] is not None)
                for i, fragment in enumerate(fragments):
                    out.write(((between if i else "") + fragment).encode())
                out.write(closing.encode())

    rows.repartition("file_name").sortWithinPartitions("file_name", "recording_id", "part").foreachPartition(write)
