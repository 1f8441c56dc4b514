-- uses: file_products, searched_terms
SELECT term, file_id, product_id, name, request_count
FROM searched_terms JOIN file_products ON starts_with(name, term)
WHERE is_published
