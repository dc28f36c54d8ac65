-- Distinct hosting locations per domain and haversine distance sum and mean over their pairs.
WITH r AS ({a_records}), m AS ({address_networks}),
l AS (SELECT DISTINCT r.domain, m.lat, m.lon FROM r JOIN m ON r.address = m.address
      WHERE m.lat IS NOT NULL AND m.lon IS NOT NULL),
p AS (SELECT x.domain, 2 * 6371.0 * asin(sqrt(pow(sin((radians(y.lat) - radians(x.lat)) / 2), 2)
          + cos(radians(x.lat)) * cos(radians(y.lat)) * pow(sin((radians(y.lon) - radians(x.lon)) / 2), 2))) AS d
      FROM l x JOIN l y ON x.domain = y.domain AND (x.lat < y.lat OR (x.lat = y.lat AND x.lon < y.lon))),
c AS (SELECT domain, count(*) AS locations FROM l GROUP BY domain)
SELECT c.domain, c.locations, coalesce(sum(p.d), 0.0) AS geo_distance_sum,
       coalesce(sum(p.d), 0.0) / c.locations AS geo_distance_mean
FROM c LEFT JOIN p ON c.domain = p.domain
GROUP BY c.domain, c.locations
