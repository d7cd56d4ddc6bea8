-- Verdict changelog decoded: one row per distinct (partition, offset).
WITH raw AS (
    SELECT DISTINCT key, value, "partition", "offset", "timestamp" FROM verdict_log
), decoded AS (
    SELECT "partition", "offset", key, "timestamp" AS record_time,
        CASE
            WHEN value IS NULL OR value = '' OR trim(value) = 'null' THEN 'delete'
            WHEN NOT coalesce(json_valid(value), false) OR json_type(value) <> 'OBJECT' THEN 'corrupt'
            WHEN coalesce(json_type(value, '$.domain') IN ('OBJECT', 'ARRAY'), false)
              OR coalesce(json_type(value, '$.timestamp') IN ('OBJECT', 'ARRAY'), false)
              OR coalesce(json_type(value, '$.suspect') NOT IN ('BOOLEAN', 'VARCHAR', 'NULL'), false)
                THEN 'corrupt'
            ELSE 'verdict'
        END AS kind,
        value
    FROM raw
), verdicts AS (
    SELECT "partition", "offset", key, kind,
        CASE WHEN kind = 'verdict' THEN json_extract_string(value, '$.domain') END AS domain,
        CASE WHEN kind = 'verdict' THEN coalesce(lower(json_extract_string(value, '$.suspect')) = 'true', false) END AS suspect,
        CASE WHEN kind = 'verdict' THEN json_extract_string(value, '$.timestamp') END AS stamp,
        record_time
    FROM decoded
)
