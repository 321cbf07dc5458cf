"""Product tables kept as Parquet files in a folder, whose layout grows over time.

A column is added without touching the rows: a file without rows that has the
new columns joins the others. The table's columns are those of all its files
together, and rows of files that lack a column have null there. So a table may
hold files of any age, and everybody sees the same columns whichever file is
read first.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfspark import schema as S
from shelfspark.operators.catalog import evolve_schema
from shelfspark.session import configure
from shelfspark.sources.captures import SchemaMismatch

log = logging.getLogger("shelfspark")


def read_table(spark: SparkSession, path: str, layout: T.StructType = S.STORED) -> DataFrame:
    """All rows and columns of a table: those of `layout` that it has first, in that order, then any others.

    A column with another type than in `layout` fails, as do files that differ in a column's type.
    """
    rows = configure(spark).read.option("mergeSchema", True).parquet(path)
    wanted = {f.name: f.dataType for f in layout.fields}
    wrong = [f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields if wanted.get(f.name, f.dataType) != f.dataType]
    if wrong:
        raise SchemaMismatch(f"{path}: types differ from the layout: {wrong}")
    in_order = [c for c in wanted if c in rows.columns] + [c for c in rows.columns if c not in wanted]
    return rows.select(*[F.col(f"`{c}`") for c in in_order])


def create_table(spark: SparkSession, path: str, layout: T.StructType = S.STORED) -> None:
    """Create an empty table at `path` unless one is there already."""
    spark.createDataFrame([], layout).write.mode("ignore").parquet(path)


def add_columns(spark: SparkSession, path: str, layout: T.StructType = S.STORED) -> list[str]:
    """Add the columns of `layout` that a table lacks, and return their names; no row changes.

    A table that has them all is left as it is, so running it again is safe.
    """
    have = read_table(spark, path, layout).columns
    missing = [f.name for f in layout.fields if f.name not in have]
    if missing:
        spark.createDataFrame([], layout).coalesce(1).write.mode("append").parquet(path)
        log.info("added columns to %s: %s", path, ", ".join(missing))
    return missing


def read_products(spark: SparkSession, path: str, least: T.StructType) -> DataFrame:
    """A dump of the product table with the columns of `least`, and any others of the current layout.

    Dumps taken while columns were being added may have files with and without them.
    """
    rows = read_table(spark, path)
    missing = [f.name for f in least.fields if f.name not in rows.columns]
    unknown = [c for c in rows.columns if c not in S.DB_COLUMNS]
    if missing or unknown:
        raise SchemaMismatch(f"{path}: not a product table: lacks {missing}, has {unknown}")
    return rows


def migrate_catalog(spark: SparkSession, old: DataFrame, path: str) -> DataFrame:
    """Add an old-layout catalogue's rows to the product table at `path`, in the current columns.

    An absent table is created empty first, and one in an older layout gets the
    columns it lacks. Columns missing from `old` come out as null text and no
    value changes. Rows whose id the table has already are left out, so that
    running it again changes nothing; rows without an id count as one id.
    """
    create_table(spark, path)
    add_columns(spark, path)
    known = read_table(spark, path).select(F.col("id").alias("known_id")).distinct()
    new = evolve_schema(old).join(known, F.col("id").eqNullSafe(F.col("known_id")), "left_anti").select(*S.DB_COLUMNS)
    if not new.isEmpty():
        new.write.mode("append").parquet(path)
    return read_table(spark, path)
