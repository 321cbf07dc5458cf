"""Readers for the captured pages and the product database dumps."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shelfspark import schema as S
from shelfspark.session import configure


class SchemaMismatch(ValueError):
    """An input file's columns do not match the declared layout."""


def _same_type(a: T.DataType, b: T.DataType) -> bool:
    timestamps = (T.TimestampType, T.TimestampNTZType)
    if isinstance(a, timestamps) and isinstance(b, timestamps):
        return True
    return a == b


def check_columns(found: T.StructType, declared: T.StructType, path: str) -> None:
    """Fail unless a file has exactly the declared columns, in any order."""
    got = {f.name: f.dataType for f in found.fields}
    want = {f.name: f.dataType for f in declared.fields}
    bad = sorted(set(got) ^ set(want) | {n for n in set(got) & set(want) if not _same_type(got[n], want[n])})
    if bad:
        raise SchemaMismatch(f"{path}: columns differ from the declared layout: {bad}")


def check_files(spark: SparkSession, path: str, declared: T.StructType) -> None:
    """Check the columns of every file of a table; only footers are read, several at a time."""
    with ThreadPoolExecutor(16) as pool:
        files = spark.read.schema(declared).parquet(path).inputFiles()
        for file, found in zip(files, pool.map(lambda f: spark.read.parquet(f).schema, files), strict=True):
            check_columns(found, declared, file)


def read_declared(spark: SparkSession, path: str, declared: T.StructType) -> DataFrame:
    """Read parquet with a declared schema; fail when the layout disagrees.

    One footer is read to check the layout (check_files checks them all); a
    missing, extra or re-typed column fails the job instead of silently
    becoming nulls.
    """
    configure(spark)
    check_columns(spark.read.parquet(path).schema, declared, path)
    return spark.read.schema(declared).parquet(path)


def scan_pages(spark: SparkSession, path: str) -> DataFrame:
    """Captured pages (page_captures layout), typed as declared."""
    return read_declared(spark, path, S.CAPTURES)


def read_seeds(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, S.SEEDS)


def scan_html_files(spark: SparkSession, path: str, base_url: str | None = None) -> DataFrame:
    """Saved HTML files below `path` as pages: (url, html), decoded as UTF-8.

    The url is the file's path below `path` appended to `base_url` when one
    is given, else the file's own path.
    """
    from pyspark.sql import functions as F

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    html = F.decode(F.col("content"), "UTF-8")
    url = F.col("path")
    if base_url:
        root = "/" + path.rstrip("/").rsplit("/", 1)[-1] + "/"
        url = F.concat(F.lit(base_url.rstrip("/") + "/"), F.substring_index(F.col("path"), root, -1))
    return files.select(url.alias("url"), html.alias("html"))
