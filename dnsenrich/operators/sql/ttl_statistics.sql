-- TTL statistics per (domain, rr_type) over distinct observations.
WITH d AS (SELECT DISTINCT * FROM dns_observations)
SELECT domain, rr_type, count(*) AS observations, min(ttl) AS ttls_min, max(ttl) AS ttls_max,
       avg(ttl) AS ttls_mean, quantile_cont(ttl, 0.5)::DOUBLE AS ttls_median, stddev_pop(ttl) AS ttls_stddev
FROM d
GROUP BY domain, rr_type
