SELECT domain, status,
       CASE WHEN error IS NOT NULL OR status IS NULL THEN 'KO' ELSE 'OK' END AS outcome,
       NOT coalesce(error IS NULL AND status BETWEEN 200 AND 299 AND starts_with(body, '{}'),
                    false) AS suspect
FROM lookup_replies
