-- Broker compaction: the highest-offset record of every non-NULL key per log, whatever its value.
WITH recs AS (
  SELECT 'person_log' AS "table", key, value, topic, "partition", "offset", "timestamp" FROM person_log
  UNION ALL SELECT 'address_log' AS "table", key, value, topic, "partition", "offset", "timestamp" FROM address_log
  UNION ALL SELECT 'person_address_log' AS "table", key, value, topic, "partition", "offset", "timestamp" FROM person_address_log
  UNION ALL SELECT 'attribute_log' AS "table", key, value, topic, "partition", "offset", "timestamp" FROM attribute_log
  UNION ALL SELECT 'document_log' AS "table", key, value, topic, "partition", "offset", "timestamp" FROM document_log
  UNION ALL SELECT 'geo_log' AS "table", key, value, topic, "partition", "offset", "timestamp" FROM geo_log
  UNION ALL SELECT 'roster_log' AS "table", key, value, topic, "partition", "offset", "timestamp" FROM roster_log
)
SELECT "table", key, value, topic, "partition", "offset", "timestamp"
FROM (SELECT *, row_number() OVER (PARTITION BY "table", key ORDER BY "offset" DESC) AS rn FROM recs WHERE key IS NOT NULL)
WHERE rn = 1
