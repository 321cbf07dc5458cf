-- The legacy product dump in the current 22-column layout (DuckDB).
SELECT id, url, name, sku, brand, price, region, supplier, select_task, all_images, material_unit,
       CAST(NULL AS VARCHAR) AS description, CAST(NULL AS VARCHAR) AS quantity,
       CAST(NULL AS VARCHAR) AS pieces_in_pack, CAST(NULL AS VARCHAR) AS coverage_m2,
       CAST(NULL AS VARCHAR) AS volume_m3, CAST(NULL AS VARCHAR) AS product_length_m,
       CAST(NULL AS VARCHAR) AS product_width, CAST(NULL AS VARCHAR) AS product_thickness,
       CAST(NULL AS VARCHAR) AS product_weight_kg, CAST(NULL AS VARCHAR) AS product_type,
       CAST(NULL AS VARCHAR) AS material
FROM legacy_products
