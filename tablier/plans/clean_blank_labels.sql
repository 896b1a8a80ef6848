-- Distinct discount labels (NULL as one) stripped of Unicode white space; blank becomes 'Без скидки'.
SELECT raw_label,
       coalesce(nullif(regexp_replace(raw_label, '^[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g'), ''), 'Без скидки') AS label
FROM (SELECT DISTINCT order_discount_type AS raw_label FROM pos_lines)
