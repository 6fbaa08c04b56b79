SELECT * FROM typed_export WHERE order_ts <> ''
