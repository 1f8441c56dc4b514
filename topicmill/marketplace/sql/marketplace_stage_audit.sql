-- uses: file_products
WITH products AS (
    SELECT file_id, name, is_published,
           is_published AND loaded_at = min(loaded_at) OVER (PARTITION BY name, is_published) AS is_debut
    FROM file_products
)
SELECT (loaded_at AT TIME ZONE 'UTC')::DATE AS load_day, count(*) AS received,
       count(*) FILTER (name IS NULL) AS unusable,
       count(*) FILTER (NOT is_published) AS withheld,
       count(*) FILTER (is_published) AS published,
       count(DISTINCT name) FILTER (is_debut) AS new_names
FROM product_files LEFT JOIN products USING (file_id)
GROUP BY load_day
