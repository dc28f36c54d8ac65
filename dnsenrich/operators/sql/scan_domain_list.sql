-- Domain requests, one row per line, with one trailing carriage return removed.
SELECT request_id, batch_id,
       CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS domain
FROM lookup_requests
WHERE kind = 'domain'
