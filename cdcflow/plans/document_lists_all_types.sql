-- Current documents with data, listed per document type and owner id in binary key order.
WITH docs AS (
  -- live rows of document_log: latest decodable record per key, unless a tombstone, COMMIT or DELETE
  SELECT key, "offset", try(json_extract(txt, '$.Columns')) AS cols
  FROM (
    SELECT key, "offset", txt, value IS NULL AS tomb, try(json_extract_string(txt, '$.Operation')) AS op,
           row_number() OVER (PARTITION BY key ORDER BY "offset" DESC) AS rn
    FROM (SELECT key, "offset", value, try(decode(value)) AS txt FROM document_log WHERE key IS NOT NULL)
    WHERE value IS NULL OR (json_valid(txt) AND try(json_type(txt, '$.Columns')) = 'OBJECT')
  )
  WHERE rn = 1 AND NOT tomb AND coalesce(op, '') NOT IN ('COMMIT', 'DELETE')
),
kept AS (
  SELECT key, json_extract_string(cols, '$.objecttype') AS objecttype, json_extract_string(cols, '$.objectid') AS objectid
  FROM docs WHERE json_extract_string(cols, '$.data') IS NOT NULL
)
SELECT objecttype, objectid, list(key ORDER BY key) AS document_ids, count(*)::INTEGER AS document_count
FROM kept WHERE objecttype IS NOT NULL AND objectid IS NOT NULL GROUP BY objecttype, objectid
