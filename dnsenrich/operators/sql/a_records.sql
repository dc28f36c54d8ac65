-- Distinct (domain, ip, address) of rows typed exactly 'A' whose record is a dotted-quad IPv4 address.
SELECT DISTINCT domain, rr AS ip,
       split_part(rr, '.', 1)::BIGINT * 16777216 + split_part(rr, '.', 2)::BIGINT * 65536
       + split_part(rr, '.', 3)::BIGINT * 256 + split_part(rr, '.', 4)::BIGINT AS address
FROM dns_observations
WHERE rr_type = 'A' AND regexp_full_match(rr, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
  AND split_part(rr, '.', 1)::INT <= 255 AND split_part(rr, '.', 2)::INT <= 255
  AND split_part(rr, '.', 3)::INT <= 255 AND split_part(rr, '.', 4)::INT <= 255
