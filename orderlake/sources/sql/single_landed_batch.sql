SELECT * REPLACE ('orders_20240415_010000.json' AS batch_name) FROM landed_batches
