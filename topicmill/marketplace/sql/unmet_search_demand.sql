-- uses: file_products, searched_terms
SELECT term, request_count, last_requested, count(name) AS withheld_count
FROM searched_terms LEFT JOIN file_products ON starts_with(name, term)
GROUP BY term, request_count, last_requested
HAVING count(*) FILTER (is_published) = 0
