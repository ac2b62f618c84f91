-- uses: depot_records
WITH sale_records AS (SELECT * FROM depot_records)
SELECT * FROM ${unknown_product_names}
