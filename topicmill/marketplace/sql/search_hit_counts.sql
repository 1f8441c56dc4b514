-- uses: search_substring_counts
SELECT DISTINCT request_id, term, coalesce(prefix_hits, 0) AS hit_count
FROM search_requests LEFT JOIN search_substring_counts USING (term)
