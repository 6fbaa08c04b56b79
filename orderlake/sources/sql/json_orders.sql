SELECT * EXCLUDE (line_no, line_text) FROM json_order_lines
