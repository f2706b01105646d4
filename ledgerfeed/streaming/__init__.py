"""Structured Streaming jobs over arriving feed files and ledger rows."""
