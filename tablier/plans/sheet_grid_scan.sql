-- Payroll sheet rows after the header with at least eight cells, cells 0-7 as stored.
SELECT row_id, sheet_name, row_no, cells[1] AS day_cell, cells[2] AS fot_povar_cell, cells[3] AS fot_kur_cell,
       cells[4] AS fot_ofis_cell, cells[5] AS fot_uborsh_cell, cells[6] AS department_cell,
       cells[7] AS reklama_budget_cell, cells[8] AS fot_reklamy_cell
FROM payroll_sheet WHERE row_no <> 1 AND len(cells) >= 8
