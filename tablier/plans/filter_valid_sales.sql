-- Sales lines neither reversed nor deleted.
SELECT * FROM pos_lines WHERE storned = 'FALSE' AND deleted_with_writeoff = 'NOT_DELETED' AND order_deleted = 'NOT_DELETED'
