"""The stored catalogue: typing, layout mapping, anti join, merge and upsert."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark import schema as S
from shelfspark.functions.text import strip_ws

_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def stored_text(col: Column) -> Column:
    """Database text with the 'N/A' sentinel and empty text as null."""
    t = strip_ws(col)
    return F.when((t != "") & (t != "N/A"), t)


def _number(col: Column) -> Column:
    return F.when(col.rlike(_NUMBER), col.try_cast("double"))


def typed_stored_catalog(stored: DataFrame) -> DataFrame:
    """The text-typed product table in the typed catalogue layout.

    Rows with a null url are left out (they go to the rejects of a run).
    """
    t = {c: stored_text(F.col(c)) for c in S.DB_COLUMNS if c not in ("id", "price")}
    images = F.filter(F.transform(F.split(t["all_images"], ", "), strip_ws), lambda x: x != "")
    volume_text = t["volume_m3"]
    volume = _number(F.substring_index(volume_text, " ", 1))
    source = (
        F.when(volume_text.contains("(Calculated)"), F.lit("calculated"))
        .when(volume_text.contains("Est."), F.lit("estimated"))
        .otherwise(F.lit("stated"))
    )
    cols = {
        "url": F.col("url"),
        "name": t["name"],
        "sku": t["sku"],
        "supplier": t["supplier"],
        "price": F.when(F.col("price") != 0, F.col("price")).cast(S.PRICE),
        "images": F.when(F.size(images) > 0, images),
        "region": t["region"],
        "brand": t["brand"],
        "quantity": F.when(t["quantity"].rlike(r"^[+-]?[0-9]+$"), t["quantity"].try_cast("int")),
        "pieces_in_pack": t["pieces_in_pack"],
        "coverage_m2": _number(t["coverage_m2"]),
        "coverage_raw": t["coverage_m2"],
        "volume_m3": volume,
        "volume_source": F.when(volume.isNotNull(), source),
        "length_m": _number(t["product_length_m"]),
        "width_m": _number(t["product_width"]),
        "thickness_m": _number(t["product_thickness"]),
        "weight_raw": t["product_weight_kg"],
        "product_type": t["product_type"],
        "material": t["material"],
        "description": t["description"],
    }
    return stored.filter(F.col("url").isNotNull()).select(
        *[cols[c].alias(c) for c in S.CATALOG_COLUMNS]
    )


def plain_number(col: Column) -> Column:
    """A number as plain decimal text: no exponent, no trailing zeros; null if it is not finite.

    The digits are those of the number's own text, with the point moved by its exponent.
    """
    text = col.cast("double").cast("string")
    whole, fraction = (F.regexp_extract(text, r"^-?([0-9]+)\.([0-9]+)", n) for n in (1, 2))
    digits, exponent = F.concat(whole, fraction), F.regexp_extract(text, r"E(-?[0-9]+)$", 1).try_cast("int")
    point = F.length(whole) + exponent
    zeros = F.repeat(F.lit("0"), F.greatest(-point, point - F.length(digits), F.lit(0)))
    moved = (
        F.when(point <= 0, F.concat(F.lit("0."), zeros, digits))
        .when(point >= F.length(digits), F.concat(digits, zeros))
        .otherwise(F.concat(F.substring(digits, F.lit(1), point), F.lit("."), F.substring(digits, point + 1, F.length(digits))))
    )
    plain = F.when(exponent.isNull(), text).otherwise(F.concat(F.when(text.startswith("-"), "-").otherwise(""), moved))
    stripped = F.regexp_replace(F.regexp_replace(plain, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")
    return F.when(text.rlike("^-?[0-9]"), stripped)


def volume_label(volume: Column, source: Column) -> Column:
    """The database's volume text: labelled for estimated and calculated values."""
    return (
        F.when(volume.isNull(), F.lit(None).cast("string"))
        .when(source == "estimated", F.concat(F.format_string("%.4f", volume), F.lit(" m3 (Est. from density)")))
        .when(source == "calculated", F.concat(F.format_string("%.6f", volume), F.lit(" m3 (Calculated)")))
        .otherwise(plain_number(volume))
    )


def catalog_projection(records: DataFrame) -> DataFrame:
    """Typed records in the database's 21-column layout (all but id)."""
    cols = {
        "url": F.col("url"),
        "name": F.col("name"),
        "sku": F.col("sku"),
        "brand": F.col("brand"),
        "price": F.col("price"),
        "region": F.col("region"),
        "supplier": F.col("supplier"),
        "select_task": F.lit(None).cast("string"),
        "all_images": F.array_join(F.col("images"), ", "),
        "material_unit": F.lit(None).cast("string"),
        "description": F.col("description"),
        "quantity": F.col("quantity").cast("string"),
        "pieces_in_pack": F.col("pieces_in_pack"),
        "coverage_m2": plain_number(F.col("coverage_m2")),
        "volume_m3": volume_label(F.col("volume_m3"), F.col("volume_source")),
        "product_length_m": plain_number(F.col("length_m")),
        "product_width": plain_number(F.col("width_m")),
        "product_thickness": plain_number(F.col("thickness_m")),
        "product_weight_kg": F.col("weight_raw"),
        "product_type": F.col("product_type"),
        "material": F.col("material"),
    }
    return records.select(*[cols[c].alias(c) for c in S.DB_COLUMNS if c != "id"])


def stored_urls(stored: DataFrame) -> DataFrame:
    return stored.select("url").filter(F.col("url").isNotNull())


def new_products(listings: DataFrame, stored: DataFrame) -> DataFrame:
    """Listed products whose exact url is not stored yet (an anti join)."""
    return listings.join(stored_urls(stored), "url", "left_anti")


def enrich_listing(stubs: DataFrame, records: DataFrame) -> DataFrame:
    """Join stubs to their product records; the page value wins unless missing.

    A stub without a record is dropped.
    """
    r = records.alias("r")
    s = stubs.select("url", F.col("name").alias("stub_name"), F.col("sku").alias("stub_sku"))
    joined = r.join(s, "url")
    cols = {c: F.col(f"r.{c}") for c in S.CATALOG_COLUMNS}
    cols["url"] = F.col("url")
    cols["name"] = F.coalesce(F.col("r.name"), F.col("stub_name"))
    cols["sku"] = F.coalesce(F.col("r.sku"), F.col("stub_sku"))
    return joined.select(*[cols[c].alias(c) for c in S.CATALOG_COLUMNS])


def upsert_products(catalog: DataFrame, updates: DataFrame, order: tuple[str, ...] = ("fetched_at", "capture_id")) -> DataFrame:
    """Apply updates by url: the latest update replaces the whole row.

    The latest update per url (greatest `order`) is found with a partial
    aggregate, so a url with very many updates is reduced before the shuffle.
    The result does not depend on partitioning or read order, and applying
    the same updates twice gives the same catalogue.
    """
    cols = S.CATALOG_COLUMNS
    latest = updates.groupBy("url").agg(
        F.max_by(F.struct(*[c for c in cols if c != "url"]), F.struct(*order)).alias("u")
    ).select("url", "u.*")
    kept = catalog.join(latest.select("url"), "url", "left_anti")
    return kept.select(*cols).unionByName(latest.select(*cols))


def insert_new(catalog: DataFrame, rows: DataFrame) -> DataFrame:
    """Add rows whose url the catalogue lacks; stored rows are never changed."""
    fresh = rows.join(catalog.select("url"), "url", "left_anti")
    return catalog.select(*S.CATALOG_COLUMNS).unionByName(fresh.select(*S.CATALOG_COLUMNS))


def replace_rows(catalog: DataFrame, rows: DataFrame) -> DataFrame:
    """Replace catalogue rows by url with `rows` as a whole; keep the others."""
    kept = catalog.join(rows.select("url"), "url", "left_anti")
    return kept.select(*S.CATALOG_COLUMNS).unionByName(rows.select(*S.CATALOG_COLUMNS))


def evolve_schema(df: DataFrame, target=S.STORED) -> DataFrame:
    """Bring a catalogue frame to the current layout: missing columns as typed
    nulls, columns in layout order, existing values unchanged. Safe to repeat."""
    have = set(df.columns)
    return df.select(
        *[
            F.col(f.name).cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType).alias(f.name)
            for f in target.fields
        ]
    )
