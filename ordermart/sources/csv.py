"""Header CSV files of a drop: read, and load into the raw schema."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from itertools import groupby
from operator import add, itemgetter
from urllib.parse import unquote

from pyspark import RDD
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType, TimestampType

from ordermart.sources.catalog import write_tables


def _reader(spark: SparkSession):
    # multiLine keeps quoted line breaks inside one record; a doubled quote is an
    # escaped quote; an empty field, quoted or not, is NULL; a malformed record fails.
    return (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("unescapedQuoteHandling", "RAISE_ERROR")
        .option("nullValue", "")
        .option("emptyValue", None)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
        .option("encoding", "UTF-8")
    )


def file_layouts(spark: SparkSession, path: str) -> dict[str, tuple[str, bool]]:
    """The record separator of each CSV file under a path, read from the end of its header
    line, and whether any record may run over several lines, in one job for any number of files.

    Spark must be told the separator: otherwise a quoted CR-LF inside a field of a
    CR-LF file is rewritten to LF. Fails when a file has an odd number of quotes: its last
    open quote would take all later records into one field.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.regexp_count("value", F.lit('"')).alias("quotes"),
        F.contains(F.rtrim("value", F.lit("\r")), F.lit("\r")).alias("returns"),
        F.when(F.endswith("value", F.lit("\r")), "\r\n").when(F.contains("value", F.lit("\r")), "\r")
        .otherwise("\n").alias("separator"),
        F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias("place"),
    )
    files = lines.groupBy("file").agg(
        (F.sum("quotes") % 2 == 1).alias("unclosed"), F.min_by("separator", "place").alias("separator"),
        # Where each line closes its quotes, none breaks inside a field.
        F.bool_or((F.col("quotes") % 2 == 1) | F.col("returns")).alias("broken"),
    ).collect()
    if unclosed := [r.file for r in files if r.unclosed]:
        raise ValueError(f"unclosed quote in {min(unclosed)}")
    return {unquote(r.file): (r.separator, r.broken) for r in files}


def _strip_bom(df: DataFrame) -> DataFrame:
    first = df.columns[0] if df.columns else None
    if first and first.startswith("﻿"):
        df = df.withColumnRenamed(first, first.lstrip("﻿"))
    return df


def read_raw_csv(spark: SparkSession, path: str, infer: bool = False) -> DataFrame:
    """Reads a header CSV file (or folder of them) into rows.

    With ``infer=False`` every column is text exactly as written after unquoting.
    With ``infer=True`` types are inferred; timestamps are read without a zone, so
    their wall-clock values do not depend on the session time zone.
    Many tasks share a large file, also when quoted fields in it have line breaks; only a file
    whose lines end in a lone CR is read by one task. Files may differ in their line ends. An
    unclosed quote fails the read.
    """
    alike: dict[tuple[str, bool], list[str]] = {}
    for file, layout in sorted(file_layouts(spark, path).items()):
        alike.setdefault(layout, []).append(file)
    parts = [_read_alike(spark, files, *layout, infer) for layout, files in alike.items()]
    return reduce(DataFrame.unionByName, parts) if parts else _reader(spark).csv(path)


def _read_alike(spark: SparkSession, files: list[str], sep: str, broken: bool, infer: bool) -> DataFrame:
    """Files with one record separator, as rows."""
    reader = _reader(spark).option("lineSep", sep).option("multiLine", broken)
    source: list[str] | RDD[str] = files
    names = None
    if broken and sep != "\r":
        names = reader.csv(files).columns
        source = _records(spark, files, sep)
        reader = reader.option("header", False).schema(StructType([StructField(n, StringType()) for n in names]))
    if infer:
        typed = _reader(spark).option("lineSep", sep).option("multiLine", broken).option("inferSchema", True)
        inferred = typed.option("header", names is None).csv(source).schema
        reader = reader.schema(StructType([
            StructField(name, TimestampNTZType() if isinstance(f.dataType, TimestampType)
                        else f.dataType, True)
            for name, f in zip(names or inferred.names, inferred)
        ]))
    return _strip_bom(reader.csv(source))


def _records(spark: SparkSession, files: list[str], sep: str) -> RDD[str]:
    """The text of each record below the header, for files whose quoted fields may hold line breaks.

    Tasks share a large file. Whether a part of it begins inside a quoted field follows from the
    quotes before it, which are counted first; the task that has a record's first line also gets
    the lines that the next parts hold of it.
    """
    # Both passes must see the same parts, so they share one RDD.
    lines = spark.read.option("lineSep", "\n").text(files).select(
        "_metadata.file_path", "_metadata.file_block_start", "value"
    ).rdd
    part = itemgetter(0, 1)
    quotes = lines.map(lambda line: (part(line), line[2].count('"'))).reduceByKey(add).collect()
    begun, inside = set(), False  # the parts that begin inside a quoted field
    for key, count in sorted(quotes):
        if inside:
            begun.add(key)
        inside ^= count % 2 == 1

    def heads(rows):
        """Of each part begun inside a field: the lines up to the one that closes it, if any does."""
        for key, block in groupby(rows, part):
            if key in begun:
                text, closed = [], False
                while not closed and (line := next(block, None)):
                    text.append(line[2])
                    closed = line[2].count('"') % 2 == 1
                yield key, (text, closed)

    found = dict(lines.mapPartitions(heads).collect()) if begun else {}
    rest, following = {}, []  # the lines that later parts hold of the last record of each part
    for key, _ in sorted(quotes, reverse=True):
        rest[key] = following
        text, closed = found.get(key, ([], True))
        following = text if closed else text + following

    def records(rows):
        for key, block in groupby(rows, part):
            skipped, below, opened, text = key not in begun, key[1] > 0, False, []
            for line in block:
                odd = line[2].count('"') % 2 == 1
                if not skipped:
                    skipped = odd
                    continue
                text.append(line[2])
                opened ^= odd
                if not opened:
                    record, text = "\n".join(text), []
                    if below:
                        yield record.removesuffix(sep[:-1])
                    below = below or bool(record.strip())
            if text:
                yield "\n".join(text + rest[key]).removesuffix(sep[:-1])

    return lines.mapPartitions(records)


def load_raw(
    spark: SparkSession,
    csv_dir: str,
    manifest: Mapping[str, str],
    schema: str = "raw",
) -> DataFrame:
    """Loads one drop of header CSV files into the raw schema, one table per manifest
    entry (file name -> table name), and returns the load audit.

    Every manifest file is resolved before any table is replaced, so a missing file
    fails the load with its path and changes nothing. Files outside the manifest are
    ignored. Columns are bound by header name and kept as text.
    """
    frames: dict[str, DataFrame] = {}
    for file_name, table in manifest.items():
        path = f"{csv_dir.rstrip('/')}/{file_name}"
        try:
            frames[table] = read_raw_csv(spark, path)
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            raise FileNotFoundError(f"manifest file missing: {path}") from exc
    return write_tables(spark, frames, schema)
