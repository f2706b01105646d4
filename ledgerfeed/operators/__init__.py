"""DataFrame-to-DataFrame operators of the reconciliation, ledger and report jobs."""
