-- Lookups whose newest response timed out or failed with a server error.
WITH d AS (SELECT DISTINCT * FROM raw_responses),
g AS (SELECT facet, key, rr_type, sum(attempts) AS attempts_total,
             arg_max({'s': http_status, 'e': error, 't': fetched_at}, (fetched_at, coalesce(body, ''), body IS NOT NULL)) AS r
      FROM d GROUP BY facet, key, rr_type)
SELECT facet, key, rr_type, r.t AS last_fetched_at, r.e AS last_error, attempts_total
FROM g WHERE r.s IS NULL OR r.s >= 500
