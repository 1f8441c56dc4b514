-- The files that hold a valid product, each marked if it was published.
-- uses: product_members, ban_changelog
WITH decisions AS (
    SELECT * FROM ban_changelog
    QUALIFY row_number() OVER (PARTITION BY product_name, issued_at ORDER BY command_id DESC, update_no DESC) = 1
)
SELECT f.file_id, f.loaded_at, p.*, NOT coalesce(d.banned, false) AS is_published
FROM (SELECT * REPLACE (loaded_at AT TIME ZONE 'UTC' AS loaded_at) FROM product_files) f
JOIN product_members p ON f.file_text = p.text
ASOF LEFT JOIN decisions d ON d.product_name = p.name AND f.loaded_at >= d.issued_at
