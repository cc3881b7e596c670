"""Analytics for a payment ledger with one row per transaction."""
