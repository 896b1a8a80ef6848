-- Stock counts with the product list's least name for the canonical code where the count has none.
WITH names AS (SELECT CASE WHEN regexp_replace(product_num, '^[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g') <> '' AND regexp_full_match(regexp_replace(product_num, '^[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g'), '0+') THEN '0' ELSE regexp_replace(regexp_replace(product_num, '^[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g'), '^0+', '') END AS canon, min(product_name) AS list_name FROM prep_items GROUP BY 1)
SELECT c.count_id, c.department, c.product_num, coalesce(c.product_name, n.list_name) AS product_name
FROM stock_counts c LEFT JOIN names n ON n.canon = CASE WHEN regexp_replace(c.product_num, '^[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g') <> '' AND regexp_full_match(regexp_replace(c.product_num, '^[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g'), '0+') THEN '0' ELSE regexp_replace(regexp_replace(c.product_num, '^[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g'), '^0+', '') END
