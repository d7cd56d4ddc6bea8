, latest AS (
    SELECT key, arg_max({'kind': kind, 'suspect': suspect, 'record_time': record_time}, "offset") AS r
    FROM verdicts WHERE kind <> 'corrupt' GROUP BY key
), aged AS (
    SELECT r.suspect AS suspect,
           (epoch_ms(TIMESTAMPTZ '2026-03-29 00:00:00+00') // 1800000) * 1800000
             - epoch_ms(r.record_time) >= 86400000 AS expired
    FROM latest WHERE r.kind = 'verdict'
)
SELECT TIMESTAMPTZ '2026-03-29 00:00:00+00' AS sweep_at,
       count(*) FILTER (WHERE expired) AS evicted,
       count(*) FILTER (WHERE NOT expired) AS kept,
       count(*) FILTER (WHERE expired AND suspect) AS suspect_evicted
FROM aged
