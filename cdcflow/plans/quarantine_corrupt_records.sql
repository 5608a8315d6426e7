-- Distinct records whose value is present but not decodable.
WITH recs AS (
  SELECT 'person_log' AS "table", key, value, topic, "partition", "offset", "timestamp" FROM person_log
  UNION ALL SELECT 'address_log' AS "table", key, value, topic, "partition", "offset", "timestamp" FROM address_log
  UNION ALL SELECT 'person_address_log' AS "table", key, value, topic, "partition", "offset", "timestamp" FROM person_address_log
  UNION ALL SELECT 'attribute_log' AS "table", key, value, topic, "partition", "offset", "timestamp" FROM attribute_log
  UNION ALL SELECT 'document_log' AS "table", key, value, topic, "partition", "offset", "timestamp" FROM document_log
  UNION ALL SELECT 'geo_log' AS "table", key, value, topic, "partition", "offset", "timestamp" FROM geo_log
  UNION ALL SELECT 'roster_log' AS "table", key, value, topic, "partition", "offset", "timestamp" FROM roster_log
), distinct_recs AS (
  SELECT DISTINCT ON ("table", topic, "partition", "offset") *, try(decode(value)) AS txt FROM recs
)
SELECT "table", topic, "partition", "offset", key, value
FROM distinct_recs
WHERE value IS NOT NULL AND NOT coalesce(
  CASE WHEN "table" = 'roster_log'
       THEN json_valid(txt) AND try(json_type(txt)) = 'ARRAY'
            AND try(json_array_length(txt)) = len(list_filter(try(json_extract(txt, '$[*]')), lambda x: try(json_type(x, '$.Columns')) = 'OBJECT'))
       ELSE json_valid(txt) AND try(json_type(txt, '$.Columns')) = 'OBJECT' END, false)
