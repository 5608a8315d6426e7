-- Decoded messages with every DELETE turned into a tombstone.
WITH recs AS (
  SELECT 'person_log' AS "table", key, value, topic, "partition", "offset", "timestamp" FROM person_log
  UNION ALL SELECT 'address_log' AS "table", key, value, topic, "partition", "offset", "timestamp" FROM address_log
  UNION ALL SELECT 'person_address_log' AS "table", key, value, topic, "partition", "offset", "timestamp" FROM person_address_log
  UNION ALL SELECT 'attribute_log' AS "table", key, value, topic, "partition", "offset", "timestamp" FROM attribute_log
  UNION ALL SELECT 'document_log' AS "table", key, value, topic, "partition", "offset", "timestamp" FROM document_log
  UNION ALL SELECT 'geo_log' AS "table", key, value, topic, "partition", "offset", "timestamp" FROM geo_log
), distinct_recs AS (
  SELECT DISTINCT ON ("table", topic, "partition", "offset")
         "table", topic, "partition", "offset", key, value, try(decode(value)) AS txt
  FROM recs
), decoded AS (
  -- tombstones and values that are JSON objects with a Columns object
  SELECT "table", topic, "partition", "offset", key, value IS NULL AS tombstone,
         CASE WHEN value IS NOT NULL THEN try(json_extract_string(txt, '$.Operation')) END AS operation,
         CASE WHEN value IS NOT NULL THEN try(json_extract(txt, '$.Columns')) END AS cols
  FROM distinct_recs
  WHERE value IS NULL OR (json_valid(txt) AND try(json_type(txt, '$.Columns')) = 'OBJECT')
)
SELECT "table", topic, "partition", "offset", key,
       CASE WHEN operation = 'DELETE' THEN NULL ELSE operation END AS operation,
       tombstone OR coalesce(operation = 'DELETE', false) AS tombstone
FROM decoded
