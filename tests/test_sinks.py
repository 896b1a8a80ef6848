from tablier.sinks.jdbc import merge_statement


def test_merge_statement_updates_non_key_columns():
    sql = merge_statement("margin_daily", "margin_stage", ["department", "oper_day", "revenue"], ["department", "oper_day"])
    assert sql == (
        "INSERT INTO margin_daily (department, oper_day, revenue) SELECT department, oper_day, revenue "
        "FROM margin_stage ON CONFLICT (department, oper_day) DO UPDATE SET revenue = EXCLUDED.revenue"
    )
