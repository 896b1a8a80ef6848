-- Sales lines of the listed restaurant.
SELECT * FROM pos_lines WHERE department IN ('Фуд-холл Северный')
