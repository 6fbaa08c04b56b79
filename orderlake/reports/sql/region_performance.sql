SELECT state, sum(qty * unit_price) AS rev
FROM export_rows_with_state
GROUP BY state
ORDER BY round(rev, 4) DESC NULLS LAST, state NULLS LAST
