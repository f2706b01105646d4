"""Column expressions: feed text parsing and formatting, ledger keys, file names."""
