SELECT * FROM merged_fact WHERE order_date BETWEEN DATE '2024-03-25' AND DATE '2024-04-05'
