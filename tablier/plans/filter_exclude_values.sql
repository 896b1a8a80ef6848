-- Sales lines whose courier is neither NULL nor the pickup label.
SELECT * FROM pos_lines WHERE delivery_courier IS NOT NULL AND delivery_courier <> 'Самовывоз'
