, latest AS (
    SELECT key, arg_max({'kind': kind, 'domain': domain, 'suspect': suspect, 'stamp': stamp,
                         'record_time': record_time, 'partition': "partition", 'offset': "offset"},
                        "offset") AS r
    FROM verdicts WHERE kind <> 'corrupt' GROUP BY key
)
SELECT key, r.domain AS domain, r.suspect AS suspect, r.stamp AS stamp,
       r.record_time AS record_time, r.partition AS "partition", r.offset AS "offset"
FROM latest
WHERE r.kind = 'verdict'
  AND (epoch_ms(TIMESTAMPTZ '2026-03-29 00:00:00+00') // 1800000) * 1800000
      - epoch_ms(r.record_time) < 86400000
