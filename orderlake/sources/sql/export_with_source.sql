SELECT *, 'raw' AS source FROM typed_export
