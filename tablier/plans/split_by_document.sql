-- Stock postings with empty documents as NULL and a flag for having one.
SELECT * REPLACE (nullif(document, '') AS document), nullif(document, '') IS NOT NULL AS has_document FROM stock_moves
