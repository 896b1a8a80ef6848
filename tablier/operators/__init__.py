"""Table operators: grouped reports, keyed merges, reconciliation, batch balances."""
