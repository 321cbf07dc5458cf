-- The text-typed product table in the typed catalogue layout (DuckDB).
WITH s AS (
  SELECT * REPLACE (
    CASE WHEN regexp_replace(name, '^\s+|\s+$', '', 'g') IN ('', 'N/A') THEN NULL ELSE regexp_replace(name, '^\s+|\s+$', '', 'g') END AS name,
    CASE WHEN regexp_replace(sku, '^\s+|\s+$', '', 'g') IN ('', 'N/A') THEN NULL ELSE regexp_replace(sku, '^\s+|\s+$', '', 'g') END AS sku,
    CASE WHEN regexp_replace(brand, '^\s+|\s+$', '', 'g') IN ('', 'N/A') THEN NULL ELSE regexp_replace(brand, '^\s+|\s+$', '', 'g') END AS brand,
    CASE WHEN regexp_replace(region, '^\s+|\s+$', '', 'g') IN ('', 'N/A') THEN NULL ELSE regexp_replace(region, '^\s+|\s+$', '', 'g') END AS region,
    CASE WHEN regexp_replace(supplier, '^\s+|\s+$', '', 'g') IN ('', 'N/A') THEN NULL ELSE regexp_replace(supplier, '^\s+|\s+$', '', 'g') END AS supplier,
    CASE WHEN regexp_replace(all_images, '^\s+|\s+$', '', 'g') IN ('', 'N/A') THEN NULL ELSE regexp_replace(all_images, '^\s+|\s+$', '', 'g') END AS all_images,
    CASE WHEN regexp_replace(description, '^\s+|\s+$', '', 'g') IN ('', 'N/A') THEN NULL ELSE regexp_replace(description, '^\s+|\s+$', '', 'g') END AS description,
    CASE WHEN regexp_replace(quantity, '^\s+|\s+$', '', 'g') IN ('', 'N/A') THEN NULL ELSE regexp_replace(quantity, '^\s+|\s+$', '', 'g') END AS quantity,
    CASE WHEN regexp_replace(pieces_in_pack, '^\s+|\s+$', '', 'g') IN ('', 'N/A') THEN NULL ELSE regexp_replace(pieces_in_pack, '^\s+|\s+$', '', 'g') END AS pieces_in_pack,
    CASE WHEN regexp_replace(coverage_m2, '^\s+|\s+$', '', 'g') IN ('', 'N/A') THEN NULL ELSE regexp_replace(coverage_m2, '^\s+|\s+$', '', 'g') END AS coverage_m2,
    CASE WHEN regexp_replace(volume_m3, '^\s+|\s+$', '', 'g') IN ('', 'N/A') THEN NULL ELSE regexp_replace(volume_m3, '^\s+|\s+$', '', 'g') END AS volume_m3,
    CASE WHEN regexp_replace(product_length_m, '^\s+|\s+$', '', 'g') IN ('', 'N/A') THEN NULL ELSE regexp_replace(product_length_m, '^\s+|\s+$', '', 'g') END AS product_length_m,
    CASE WHEN regexp_replace(product_width, '^\s+|\s+$', '', 'g') IN ('', 'N/A') THEN NULL ELSE regexp_replace(product_width, '^\s+|\s+$', '', 'g') END AS product_width,
    CASE WHEN regexp_replace(product_thickness, '^\s+|\s+$', '', 'g') IN ('', 'N/A') THEN NULL ELSE regexp_replace(product_thickness, '^\s+|\s+$', '', 'g') END AS product_thickness,
    CASE WHEN regexp_replace(product_weight_kg, '^\s+|\s+$', '', 'g') IN ('', 'N/A') THEN NULL ELSE regexp_replace(product_weight_kg, '^\s+|\s+$', '', 'g') END AS product_weight_kg,
    CASE WHEN regexp_replace(product_type, '^\s+|\s+$', '', 'g') IN ('', 'N/A') THEN NULL ELSE regexp_replace(product_type, '^\s+|\s+$', '', 'g') END AS product_type,
    CASE WHEN regexp_replace(material, '^\s+|\s+$', '', 'g') IN ('', 'N/A') THEN NULL ELSE regexp_replace(material, '^\s+|\s+$', '', 'g') END AS material
  )
  FROM stored_products
  WHERE url IS NOT NULL
),
v AS (
  SELECT *,
    CASE WHEN regexp_full_match(split_part(volume_m3, ' ', 1), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN CAST(split_part(volume_m3, ' ', 1) AS DOUBLE) END AS volume_num,
    list_filter(list_transform(string_split(all_images, ', '), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '') AS image_list
  FROM s
)
SELECT
  url, name, sku, supplier,
  CASE WHEN price <> 0 THEN price END AS price,
  CASE WHEN len(image_list) > 0 THEN image_list END AS images,
  region, brand,
  CASE WHEN regexp_full_match(quantity, '[+-]?[0-9]+') THEN TRY_CAST(quantity AS INTEGER) END AS quantity,
  pieces_in_pack,
  CASE WHEN regexp_full_match(coverage_m2, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(coverage_m2 AS DOUBLE) END AS coverage_m2,
  coverage_m2 AS coverage_raw,
  volume_num AS volume_m3,
  CASE WHEN volume_num IS NULL THEN NULL
       WHEN contains(volume_m3, '(Calculated)') THEN 'calculated'
       WHEN contains(volume_m3, 'Est.') THEN 'estimated'
       ELSE 'stated' END AS volume_source,
  CASE WHEN regexp_full_match(product_length_m, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(product_length_m AS DOUBLE) END AS length_m,
  CASE WHEN regexp_full_match(product_width, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(product_width AS DOUBLE) END AS width_m,
  CASE WHEN regexp_full_match(product_thickness, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(product_thickness AS DOUBLE) END AS thickness_m,
  product_weight_kg AS weight_raw,
  product_type, material, description
FROM v
