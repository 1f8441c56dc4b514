-- uses: banned_product_filter
SELECT request_id, term, count(*) FILTER (loaded_at <= requested_at AT TIME ZONE 'UTC') AS hits_then,
       count(name) AS hits_final
FROM (SELECT DISTINCT * FROM search_requests)
LEFT JOIN banned_product_filter ON starts_with(name, term)
GROUP BY request_id, term
