-- The distinct non-null terms, with how often and when last each was searched for.
SELECT term, count(DISTINCT request_id) AS request_count, max(requested_at) AT TIME ZONE 'UTC' AS last_requested
FROM search_requests
WHERE term IS NOT NULL
GROUP BY term
