-- uses: product_properties, searched_terms
WITH RECURSIVE reached(name, hops) USING KEY (name) AS (
    SELECT DISTINCT name, 0 FROM product_properties WHERE name IN (SELECT term FROM searched_terms)
    UNION ALL
    SELECT DISTINCT neighbour.name, hops + 1
    FROM (SELECT DISTINCT category, hops FROM reached JOIN product_properties USING (name)) own
    JOIN product_properties neighbour ON own.category IS NOT DISTINCT FROM neighbour.category
    WHERE neighbour.name NOT IN (SELECT name FROM recurring.reached)
)
SELECT name, hops FROM reached
