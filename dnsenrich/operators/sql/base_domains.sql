-- Longest public suffix, base domain and subdomain flag of every distinct observed name.
WITH n AS (SELECT DISTINCT domain FROM dns_observations),
m AS (SELECT n.domain, s.suffix FROM n JOIN suffixes s ON suffix(n.domain, '.' || s.suffix)),
b AS (SELECT domain, arg_max(suffix, length(suffix)) AS suffix FROM m GROUP BY domain),
j AS (SELECT n.domain, b.suffix,
             CASE WHEN b.suffix IS NOT NULL THEN
               string_split(left(n.domain, length(n.domain) - length(b.suffix) - 1), '.')[-1] || '.' || b.suffix
             END AS base_domain
      FROM n LEFT JOIN b ON n.domain = b.domain)
SELECT domain, suffix, base_domain,
       base_domain IS NOT NULL AND length(domain) > length(base_domain) AS is_subdomain
FROM j
