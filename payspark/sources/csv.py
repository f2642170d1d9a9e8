"""Employment CSV files: headered, ';'-separated, every value read as text."""

from __future__ import annotations

import re
from collections import defaultdict
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ..errors import DatasetNotFoundError
from ..operators.employments import cast_columns, require_columns
from ..schema import MAPPED_TYPES

CSV_OPTIONS = {"header": "true", "sep": ";", "inferSchema": "false", "mode": "PERMISSIVE"}


def read_employment_text(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files as text, binding each file's columns by its own header; an empty field is
    NULL.

    Spark takes the names from one file and binds the others by position, so files are read in
    groups of equal header lines. A group that lacks mapped columns is an error naming them;
    other columns that only some files have are NULL for the rest.
    """
    tables = []
    for header, files in sorted(files_by_header(spark, path).items()):
        table = spark.read.options(**CSV_OPTIONS).csv(files)
        require_columns(table, MAPPED_TYPES)
        tables.append(table)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)


def files_by_header(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The CSV files under a path, by their header line. Of each file only that line is read. The paths
    returned can be read as they are, whatever characters they hold."""
    try:
        files = spark.read.text(path).inputFiles()
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise DatasetNotFoundError(path) from exc
        raise
    found = defaultdict(list)
    for file in files:
        name, header = first_line(spark, file)
        if header is not None:
            found[header].append(re.sub(r"([\\\[\]{}*?])", r"\\\1", name))
    if not found:
        raise DatasetNotFoundError(path)
    return found


def first_line(spark: SparkSession, file: str) -> tuple[str, str | None]:
    """The plain path of a file that Spark lists as an encoded address, and its first line; None if the
    file is empty."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file))
    settings = spark.sparkContext._jsc.hadoopConfiguration()
    reader = jvm.java.io.BufferedReader(
        jvm.java.io.InputStreamReader(path.getFileSystem(settings).open(path), "UTF-8")
    )
    try:
        return path.toString(), reader.readLine()
    finally:
        reader.close()


def read_employments(spark: SparkSession, path: str) -> DataFrame:
    """Read employment CSV files and cast the mapped columns (failing on absent ones)."""
    return cast_columns(read_employment_text(spark, path))


def write_employments_csv(df: DataFrame, path: str, mode: str = "error") -> None:
    """Write text employment rows as headered ';'-separated CSV, NULL as an empty field."""
    (
        df.write.mode(mode)
        .option("header", "true")
        .option("sep", ";")
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("quoteAll", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
