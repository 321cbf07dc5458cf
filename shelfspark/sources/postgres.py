"""Loads for the PostgreSQL product table that need no live connection.

Spark writes the rows in the text format of PostgreSQL's COPY, and a script
beside them creates or upgrades the table, loads a staging table and merges it
by url. Both can be applied any number of times with the same result:

    psql -v ON_ERROR_STOP=1 -f <folder>/load.sql/part-00000-*.txt

psql runs where it can read the folder of lines.
"""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark import schema as S
from shelfspark.operators.catalog import catalog_projection

log = logging.getLogger("shelfspark")

# Columns of a load: all but the id, which the database gives.
LOADED = [c for c in S.DB_COLUMNS if c != "id"]
_ESCAPES = [("\\", "\\\\"), ("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r"), ("\0", "")]


def copy_field(value: Column) -> Column:
    """A value in COPY text format: null as `\\N`, U+0000, which the database refuses, removed."""
    text = value.cast("string")
    for plain, escaped in _ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return F.coalesce(text, F.lit("\\N"))


def copy_lines(rows: DataFrame) -> DataFrame:
    """Rows of the product table (all columns but id) as lines of a load: url, line."""
    return rows.select("url", F.concat_ws("\t", *[copy_field(F.col(c)) for c in LOADED]).alias("line"))


def _type(column: str) -> str:
    return "NUMERIC(12,2)" if column == "price" else "TEXT"


def load_script(table: str, data: str) -> str:
    """SQL that brings `table` up to date with the lines in the files of the folder `data`."""
    files = "'" + data.replace("'", "'\\''") + "'/part-*"  # for the shell that reads them
    program = "'" + f"cat {files}".replace("'", "''") + "'"
    types = {"id": "BIGSERIAL PRIMARY KEY", "url": "TEXT UNIQUE"}
    columns = ",\n  ".join(f"{c} {types.get(c, _type(c))}" for c in S.DB_COLUMNS)
    added = ",\n  ".join(f"ADD COLUMN IF NOT EXISTS {c} {_type(c)}" for c in S.ADDED_COLUMNS)
    names = ", ".join(LOADED)
    replaced = ",\n  ".join(f"{c} = EXCLUDED.{c}" for c in LOADED if c != "url")
    return f"""BEGIN;
CREATE TABLE IF NOT EXISTS {table} (
  {columns}
);
ALTER TABLE {table}
  {added};
CREATE TEMPORARY TABLE loaded ON COMMIT DROP AS SELECT {names} FROM {table} WITH NO DATA;
\\copy loaded ({names}) FROM PROGRAM {program} WITH (FORMAT text, ENCODING 'UTF8')
INSERT INTO {table} ({names})
SELECT {names} FROM loaded
ON CONFLICT (url) DO UPDATE SET
  {replaced};
COMMIT;"""


class Load(NamedTuple):
    lines: DataFrame
    data: str
    script: str


def write_load(records: DataFrame, path: str, table: str = "products") -> Load:
    """Write typed records as a load for `table`: a folder of lines and one with the script, both below `path`.

    `records` has one row per url. The lines are returned as written (url, line).
    """
    spark: SparkSession = records.sparkSession
    copy_lines(catalog_projection(records)).write.parquet(f"{path}/lines")
    lines = spark.read.parquet(f"{path}/lines")
    lines.select("line").write.option("lineSep", "\n").text(f"{path}/data")
    spark.createDataFrame([(load_script(table, f"{path}/data"),)], "script string").coalesce(1).write.text(f"{path}/load.sql")
    log.info("wrote %d rows to load into %s: %s", lines.count(), table, path)
    return Load(lines, f"{path}/data", f"{path}/load.sql")
