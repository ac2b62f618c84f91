-- uses: typed_file_records
SELECT * EXCLUDE (channel, day_text) FROM typed_file_records
