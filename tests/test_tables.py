"""Product tables whose files are of several layouts, and the jobs that read them."""

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfspark import schema as S
from shelfspark.operators.catalog import catalog_projection, plain_number
from shelfspark.plans import upkeep
from shelfspark.sources import tables as T
from shelfspark.sources.captures import SchemaMismatch

OLD = [(i, f"u{i}", f"name {i}", "N/A", None, Decimal("0.00"), "r", "s", None, "N/A", None) for i in range(1, 4)]


@pytest.fixture
def old(spark):
    return spark.createDataFrame(OLD, S.LEGACY)


@pytest.mark.parametrize("n_columns", [11, 15, 22])
def test_migration_onto_an_older_table(spark, old, tmp_path, n_columns):
    """The table gets all 22 columns at once, keeps its rows, and stays the same ever after."""
    path = str(tmp_path / "table")
    held = old.where("id = 1").select("*", *[F.lit(f"own {c}").alias(c) for c in S.ADDED_COLUMNS])
    held.withColumn("id", F.lit(9).cast("bigint")).select(S.DB_COLUMNS[:n_columns]).repartition(3).write.parquet(path)
    own = {c: f"own {c}" for c in S.DB_COLUMNS[11:n_columns]}
    files = None
    for _ in range(5):
        T.migrate_catalog(spark, old, path)
        rows = {r.id: r.asDict() for r in T.read_table(spark, path).collect()}
        assert [*rows[9]] == S.DB_COLUMNS and sorted(rows) == [1, 2, 3, 9]
        assert {c: rows[9][c] for c in S.ADDED_COLUMNS} == {c: own.get(c) for c in S.ADDED_COLUMNS}
        assert tuple(rows[2].values()) == OLD[1] + (None,) * 11
        assert files in (None, sorted(os.listdir(path)))
        files = sorted(os.listdir(path))


def test_columns_are_added_once_and_others_stay(spark, old, tmp_path):
    path = str(tmp_path / "table")
    old.withColumn("shelf", F.lit(7)).write.parquet(path)
    assert T.add_columns(spark, path) == S.ADDED_COLUMNS
    assert T.add_columns(spark, path) == []
    table = T.read_table(spark, path)
    assert table.columns == [*S.DB_COLUMNS, "shelf"] and table.where("shelf = 7 and material is null").count() == 3


def test_other_types_and_other_tables_fail(spark, old, tmp_path):
    old.withColumn("name", F.lit(1)).write.parquet(str(tmp_path / "typed"))
    with pytest.raises(SchemaMismatch):
        T.add_columns(spark, str(tmp_path / "typed"))
    old.drop("sku").write.parquet(str(tmp_path / "short"))
    with pytest.raises(SchemaMismatch):
        T.read_products(spark, str(tmp_path / "short"), S.LEGACY)


def test_restore_from_a_partly_upgraded_dump(spark, data_dir, tmp_path):
    """One added column is there already: its values stay, and its gaps are filled like those of the missing columns."""
    plain, upgraded = f"{data_dir}/sf0.001", str(tmp_path / "shop")
    os.mkdir(upgraded)
    for name in ("page_captures", "crawl_seeds", "stored_products"):
        os.symlink(f"{plain}/{name}.parquet", f"{upgraded}/{name}.parquet")
    dump = spark.read.parquet(f"{plain}/legacy_products.parquet")
    path = f"{upgraded}/legacy_products.parquet"
    dump.where("id % 2 = 0").withColumn("material", F.when(F.col("id") % 4 == 0, "kept")).write.parquet(path)
    dump.where("id % 2 = 1").write.mode("append").parquet(path)
    expected = {r.id: r.asDict() for r in upkeep.restore_legacy_catalog(spark, plain).collect()}
    stored = {r.id for r in spark.read.parquet(f"{plain}/stored_products.parquet").collect()}
    for i, row in expected.items():
        if i not in stored and i % 4 == 0:
            row["material"] = "kept"
    assert {r.id: r.asDict() for r in upkeep.restore_legacy_catalog(spark, upgraded).collect()} == expected


def test_numbers_of_any_size_keep_their_digits(spark):
    numbers = {
        1e25: "10000000000000000000000000", 1.25e20: "125000000000000000000", 123456789.5: "123456789.5", 1.5e7: "15000000", 0.1: "0.1",
        -2.5e-9: "-0.0000000025", 0.0: "0", 10.0: "10", 1.7976931348623157e308: "17976931348623157" + "0" * 292, 4.9e-324: "0." + "0" * 323 + "49",
        float("inf"): None, None: None, 1234567.125: "1234567.125", 12345678.25: "12345678.25",
    }
    rows = spark.createDataFrame([(n,) for n in numbers], "n double").select("n", plain_number(F.col("n")).alias("text")).collect()
    assert {r.n: r.text for r in rows} == numbers
    record = spark.createDataFrame([("u", 1e25)], "url string, coverage_m2 double")
    record = record.select(*[F.col(f.name) if f.name in record.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in S.CATALOG.fields])
    assert catalog_projection(record).first().coverage_m2 == numbers[1e25]
