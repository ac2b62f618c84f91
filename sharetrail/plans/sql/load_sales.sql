-- uses: named_depot_records
SELECT * EXCLUDE (raw_name) FROM named_depot_records WHERE product_name IS NOT NULL AND date IS NOT NULL
