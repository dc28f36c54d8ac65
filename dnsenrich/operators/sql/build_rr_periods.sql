-- History periods per (domain, rr_type): equal daily record sets at most 3 days apart merge.
WITH d AS (SELECT domain, rr_type, seen_on, list_sort(list(DISTINCT rr)) AS rrs
           FROM dns_observations GROUP BY domain, rr_type, seen_on),
f AS (SELECT *, CASE WHEN lag(seen_on) OVER w IS NULL OR seen_on - lag(seen_on) OVER w > 3
                       OR lag(rrs) OVER w <> rrs THEN 1 ELSE 0 END AS new_period
      FROM d WINDOW w AS (PARTITION BY domain, rr_type ORDER BY seen_on)),
g AS (SELECT *, sum(new_period) OVER (PARTITION BY domain, rr_type ORDER BY seen_on) AS period FROM f),
p AS (SELECT domain, rr_type, min(seen_on) AS first_seen, max(seen_on) AS last_seen, first(rrs) AS rrs,
             count(*)::INT AS days_seen
      FROM g GROUP BY domain, rr_type, period)
SELECT *, row_number() OVER (PARTITION BY domain, rr_type ORDER BY first_seen DESC)::INT AS newest_rank FROM p
