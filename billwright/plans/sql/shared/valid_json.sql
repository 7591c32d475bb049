-- Every text of the logs that is strict JSON. DuckDB alone also accepts NaN and trailing commas.
SELECT text, TRY_CAST(text AS JSON) AS parsed
FROM (
    SELECT items_json AS text FROM invoice_requests
    UNION SELECT row_json FROM staged_rows
    UNION SELECT doc_json FROM doc_requests
)
WHERE json_valid(text)
  AND NOT regexp_matches(
      regexp_replace(text, '"(\\.|[^"\\])*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf'
  )
