"""Read-only checks on deliveries, postings, balances, reports and the load log."""
