-- Per domain: age in days at 2026-03-30, private or loopback A records, MX and CNAME presence.
WITH r AS ({a_records})
SELECT o.domain, (DATE '2026-03-30' - min(o.seen_on))::INT AS age,
       coalesce(bool_or(n.domain IS NOT NULL), false) AS non_routable,
       bool_or(o.rr_type = 'MX') AS mail_exchanger, bool_or(o.rr_type = 'CNAME') AS cname
FROM dns_observations o
LEFT JOIN (SELECT DISTINCT domain FROM r
           WHERE address // 16777216 = 10 OR address // 1048576 = 2753 OR address // 65536 = 49320
              OR address // 16777216 = 127) n ON o.domain = n.domain
GROUP BY o.domain
