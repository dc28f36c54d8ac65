-- Per domain with A records: distinct addresses, their prefixes, ASNs and countries.
WITH r AS ({a_records}), m AS ({address_networks})
SELECT r.domain, count(DISTINCT r.ip) AS rips,
       list_sort(coalesce(list(DISTINCT m.prefix) FILTER (WHERE m.prefix IS NOT NULL), [])) AS prefixes,
       list_sort(coalesce(list(DISTINCT m.asn) FILTER (WHERE m.asn IS NOT NULL), [])) AS asns,
       list_sort(coalesce(list(DISTINCT m.country_code) FILTER (WHERE m.country_code IS NOT NULL), [])) AS country_codes,
       count(DISTINCT m.prefix) / count(DISTINCT r.ip) AS div_rips
FROM r LEFT JOIN m ON r.address = m.address
GROUP BY r.domain
