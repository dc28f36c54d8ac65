-- Longest-prefix match of each A-record address against the networks table.
WITH nets AS (
  SELECT *, (split_part(split_part(prefix, '/', 1), '.', 1)::BIGINT * 16777216
             + split_part(split_part(prefix, '/', 1), '.', 2)::BIGINT * 65536
             + split_part(split_part(prefix, '/', 1), '.', 3)::BIGINT * 256
             + split_part(split_part(prefix, '/', 1), '.', 4)::BIGINT) AS net
  FROM networks),
m AS (SELECT a.address, n.* FROM (SELECT DISTINCT address FROM ({a_records})) a JOIN nets n
      ON a.address // (2 ** (32 - n.prefix_length))::BIGINT = n.net // (2 ** (32 - n.prefix_length))::BIGINT)
SELECT * FROM m WHERE prefix_length = (SELECT max(prefix_length) FROM m m2 WHERE m2.address = m.address)
