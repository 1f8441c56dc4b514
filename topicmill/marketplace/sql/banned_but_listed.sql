-- uses: file_products, ban_changelog
WITH last_updates AS (
    SELECT * FROM ban_changelog
    QUALIFY row_number() OVER (PARTITION BY product_name ORDER BY issued_at DESC, command_id DESC, update_no DESC) = 1
)
SELECT name, command_id, issued_at AS banned_at, count(*) AS listed_count, max(loaded_at) AS last_published
FROM file_products JOIN last_updates ON name = product_name
WHERE banned AND is_published
GROUP BY ALL
