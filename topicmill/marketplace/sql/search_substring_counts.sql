-- uses: file_products, searched_terms
SELECT term, count(name) AS anywhere_hits, count(*) FILTER (starts_with(name, term)) AS prefix_hits
FROM searched_terms LEFT JOIN file_products ON contains(name, term)
GROUP BY term
