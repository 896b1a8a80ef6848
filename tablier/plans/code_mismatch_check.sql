-- Counts without an exactly matching planned code that match one after dropping leading zeros.
WITH planned AS (SELECT DISTINCT department, snapshot_day, product_num FROM lot_balances)
SELECT c.count_id, c.department, c.product_num, min(p.product_num COLLATE "C") AS planned_num
FROM stock_counts c JOIN planned p ON p.department = c.department AND p.snapshot_day = c.anchor_day
 AND CASE WHEN regexp_replace(p.product_num, '^[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g') <> '' AND regexp_full_match(regexp_replace(p.product_num, '^[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g'), '0+') THEN '0' ELSE regexp_replace(regexp_replace(p.product_num, '^[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g'), '^0+', '') END = CASE WHEN regexp_replace(c.product_num, '^[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g') <> '' AND regexp_full_match(regexp_replace(c.product_num, '^[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g'), '0+') THEN '0' ELSE regexp_replace(regexp_replace(c.product_num, '^[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g'), '^0+', '') END
WHERE NOT EXISTS (SELECT 1 FROM planned q WHERE q.department = c.department AND q.snapshot_day = c.anchor_day AND q.product_num = c.product_num)
GROUP BY 1, 2, 3
