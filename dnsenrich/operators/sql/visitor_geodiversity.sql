-- Each domain's share of distinct queries by client country, ranked largest first.
WITH d AS (SELECT DISTINCT * FROM dns_queries WHERE country_code IS NOT NULL),
c AS (SELECT domain, country_code, count(*) AS n FROM d GROUP BY domain, country_code),
r AS (SELECT domain, country_code, n / sum(n) OVER (PARTITION BY domain) AS visit_ratio FROM c)
SELECT domain, country_code, visit_ratio,
       row_number() OVER (PARTITION BY domain ORDER BY visit_ratio DESC, country_code) AS rank
FROM r
