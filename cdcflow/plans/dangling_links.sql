-- Live person-address links whose person id is null or not live, or whose address is not live.
WITH persons AS (
  -- live rows of person_log: latest decodable record per key, unless a tombstone, COMMIT or DELETE
  SELECT key, "offset", try(json_extract(txt, '$.Columns')) AS cols
  FROM (
    SELECT key, "offset", txt, value IS NULL AS tomb, try(json_extract_string(txt, '$.Operation')) AS op,
           row_number() OVER (PARTITION BY key ORDER BY "offset" DESC) AS rn
    FROM (SELECT key, "offset", value, try(decode(value)) AS txt FROM person_log WHERE key IS NOT NULL)
    WHERE value IS NULL OR (json_valid(txt) AND try(json_type(txt, '$.Columns')) = 'OBJECT')
  )
  WHERE rn = 1 AND NOT tomb AND coalesce(op, '') NOT IN ('COMMIT', 'DELETE')
),
addresses AS (
  -- live rows of address_log: latest decodable record per key, unless a tombstone, COMMIT or DELETE
  SELECT key, "offset", try(json_extract(txt, '$.Columns')) AS cols
  FROM (
    SELECT key, "offset", txt, value IS NULL AS tomb, try(json_extract_string(txt, '$.Operation')) AS op,
           row_number() OVER (PARTITION BY key ORDER BY "offset" DESC) AS rn
    FROM (SELECT key, "offset", value, try(decode(value)) AS txt FROM address_log WHERE key IS NOT NULL)
    WHERE value IS NULL OR (json_valid(txt) AND try(json_type(txt, '$.Columns')) = 'OBJECT')
  )
  WHERE rn = 1 AND NOT tomb AND coalesce(op, '') NOT IN ('COMMIT', 'DELETE')
),
links AS (
  -- live rows of person_address_log: latest decodable record per key, unless a tombstone, COMMIT or DELETE
  SELECT key, "offset", try(json_extract(txt, '$.Columns')) AS cols
  FROM (
    SELECT key, "offset", txt, value IS NULL AS tomb, try(json_extract_string(txt, '$.Operation')) AS op,
           row_number() OVER (PARTITION BY key ORDER BY "offset" DESC) AS rn
    FROM (SELECT key, "offset", value, try(decode(value)) AS txt FROM person_address_log WHERE key IS NOT NULL)
    WHERE value IS NULL OR (json_valid(txt) AND try(json_type(txt, '$.Columns')) = 'OBJECT')
  )
  WHERE rn = 1 AND NOT tomb AND coalesce(op, '') NOT IN ('COMMIT', 'DELETE')
),
checked AS (
  SELECT l.key, json_extract_string(l.cols, '$.personid') AS personid,
         json_extract_string(l.cols, '$.personid') IS NULL OR p.key IS NULL AS missing_person,
         a.key IS NULL AS missing_address
  FROM links l
  LEFT JOIN persons p ON p.key = json_extract_string(l.cols, '$.personid')
  LEFT JOIN addresses a ON a.key = l.key
)
SELECT * FROM checked WHERE missing_person OR missing_address
