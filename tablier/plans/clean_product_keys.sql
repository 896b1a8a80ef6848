-- Every distinct product code of the stock tables with leading zeros dropped (one character kept).
WITH codes AS (
    SELECT product_num FROM stock_moves UNION SELECT product_num FROM stock_tx_store UNION SELECT product_num FROM lot_balances
    UNION SELECT product_num FROM stock_counts UNION SELECT product_num FROM prep_items
)
SELECT product_num, CASE WHEN regexp_replace(product_num, '^[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g') <> '' AND regexp_full_match(regexp_replace(product_num, '^[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g'), '0+') THEN '0' ELSE regexp_replace(regexp_replace(product_num, '^[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g'), '^0+', '') END AS canon_num FROM codes WHERE product_num IS NOT NULL
