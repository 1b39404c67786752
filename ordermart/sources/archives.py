"""Unpacking zipped CSV drops onto shared storage, on the executors.

Spark lists the archives and deals their paths to tasks, which read each archive in place,
member by member, so its size is not bound by memory. Members are written through ``pyarrow.fs`` (local, HDFS, S3, GCS ...)
under ``<out_dir>/<archive name>/``, so two archives never overwrite each other. A
member whose path is absolute or climbs out of its folder is rejected, not written.
Each member is written to a temporary name and then moved into place, so a retried
task never leaves a half-written file under the final name.
"""

from __future__ import annotations

import sys

import posixpath
import re
import uuid
import zipfile
from collections.abc import Iterator
from urllib.parse import unquote, urlsplit

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

# Functions of this module run inside Python tasks; ship them by value so executors
# need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

UNPACKED_SCHEMA = (
    "archive string, member string, path string, n_bytes long, status string"
)


def safe_member_path(name: str) -> str | None:
    """The member's relative path, or None when it is absolute or escapes its folder."""
    if not name or name.endswith("/"):
        return None
    clean = name.replace("\\", "/")
    if clean.startswith("/") or (len(clean) > 1 and clean[1] == ":"):
        return None
    norm = posixpath.normpath(clean)
    if norm.startswith("..") or norm == ".":
        return None
    return norm


def store_uri(path: str) -> str:
    """A path of Spark's as ``pyarrow.fs`` names it."""
    scheme, colon, rest = path.partition(":")
    if scheme in ("s3a", "s3n"):
        return f"s3:{rest}"
    if scheme == "file" and colon:
        return unquote(urlsplit(path).path)
    return path


def archive_folder(archive_path: str, zip_glob: str) -> str:
    """The archive's path without its ending, from the last folder that the pattern fixes,
    so that archives of one name in several folders stay apart."""
    fixed = re.split(r"[*?\[{]", urlsplit(zip_glob).path, maxsplit=1)[0]
    path = unquote(urlsplit(archive_path).path)
    relative = path.removeprefix(fixed[:fixed.rfind("/") + 1]).strip("/")
    return relative[:-4] if relative.lower().endswith(".zip") else relative


def _unpack_batches(zip_glob: str, out_dir: str):
    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        filesystem, root = fs.FileSystem.from_uri(store_uri(out_dir))
        for batch in batches:
            rows = []
            for archive in batch["path"]:
                folder = f"{root.rstrip('/')}/{archive_folder(archive, zip_glob)}"
                source, place = fs.FileSystem.from_uri(store_uri(archive))
                with source.open_input_file(place) as file, zipfile.ZipFile(file) as zf:
                    for info in zf.infolist():
                        if info.is_dir():
                            continue
                        rel = safe_member_path(info.filename)
                        if rel is None:
                            rows.append((archive, info.filename, None, 0, "rejected"))
                            continue
                        target = f"{folder}/{rel}"
                        filesystem.create_dir(posixpath.dirname(target), recursive=True)
                        partial = f"{target}.{uuid.uuid4().hex}.partial"
                        n = 0
                        with zf.open(info) as src, filesystem.open_output_stream(partial) as dst:
                            while chunk := src.read(1 << 20):
                                dst.write(chunk)
                                n += len(chunk)
                        filesystem.move(partial, target)
                        rows.append((archive, info.filename, target, n, "written"))
            yield pd.DataFrame(rows, columns=["archive", "member", "path", "n_bytes", "status"])

    return unpack


def unpack_archives(spark: SparkSession, zip_glob: str, out_dir: str) -> DataFrame:
    """Unpacks every zip archive matching ``zip_glob`` into ``out_dir`` and returns
    one row per member: archive, member, path written, bytes and status
    (``written`` or ``rejected``). The listing is stored in a new folder under
    ``out_dir/_unpacked`` for each run, so the returned DataFrame does not unpack
    again when it is read twice and no earlier listing is removed.
    """
    archives = spark.read.format("binaryFile").load(zip_glob).select("path")
    archives = archives.repartition(spark.sparkContext.defaultParallelism, "path")
    listing = archives.mapInPandas(_unpack_batches(zip_glob, out_dir), UNPACKED_SCHEMA)
    target = f"{out_dir.rstrip('/')}/_unpacked/run-{uuid.uuid4().hex}"
    listing.write.parquet(target)
    return spark.read.parquet(target)
