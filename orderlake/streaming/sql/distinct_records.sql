SELECT DISTINCT * FROM increment_records
