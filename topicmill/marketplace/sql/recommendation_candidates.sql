-- uses: product_properties, requested_categories, searched_terms
SELECT name, name IN (SELECT term FROM searched_terms) AS requested, count(*) AS category_count
FROM product_properties p JOIN requested_categories r ON p.category IS NOT DISTINCT FROM r.category
GROUP BY name
