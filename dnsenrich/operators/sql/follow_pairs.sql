-- Follow pairs: distinct rows of one client, domain b asked within 30 minutes after domain a.
WITH d AS (SELECT DISTINCT * FROM dns_queries)
SELECT x.domain AS domain, y.domain AS related, count(*) AS score
FROM d x JOIN d y
  ON x.client = y.client AND y.ts > x.ts AND y.ts <= x.ts + INTERVAL 30 MINUTE AND x.domain <> y.domain
GROUP BY x.domain, y.domain
