-- Needed lookups of the requests that have no stored response, with how many requests need each.
WITH r AS (SELECT request_id, kind,
                  CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS key
           FROM lookup_requests),
n AS (SELECT r.key, x.facet, x.rr_type FROM r JOIN (VALUES
        ('domain', 'categorization', NULL), ('domain', 'cooccurrences', NULL), ('domain', 'related', NULL),
        ('domain', 'security', NULL), ('domain', 'tags', NULL), ('domain', 'domain_history', 'A'),
        ('ip', 'ip_history', 'A'), ('ip', 'ip_malicious', NULL)) x(kind, facet, rr_type) ON r.kind = x.kind),
c AS (SELECT facet, key, rr_type, count(*) AS requests FROM n GROUP BY ALL)
SELECT * FROM c WHERE NOT EXISTS (
  SELECT 1 FROM raw_responses w
  WHERE w.facet = c.facet AND w.key = c.key AND w.rr_type IS NOT DISTINCT FROM c.rr_type)
