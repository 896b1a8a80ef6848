"""Writers: stored tables on shared storage and relational databases."""
