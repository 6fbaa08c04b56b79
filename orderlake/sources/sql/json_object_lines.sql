-- The lines that are not blank, each with its text as a document if it is one JSON object.
SELECT
    *,
    CASE WHEN json_valid(line_text) AND regexp_matches(line_text, '^\s*\{') THEN line_text END AS document
FROM order_json_lines
WHERE trim(line_text, ' ') <> ''
