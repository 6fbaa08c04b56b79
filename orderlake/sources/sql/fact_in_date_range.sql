SELECT * FROM export_fact WHERE order_date BETWEEN DATE '2023-12-24' AND DATE '2024-01-10'
