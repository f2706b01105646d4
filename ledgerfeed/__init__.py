"""Spark jobs for transit-card and e-wallet feeds.

The package reconciles daily operation-history XML feeds against the card
ledger, reports on feeds, ledger, messages, wallets and holders, soft-deletes
ledger rows, and exports dated client, wallet and operation-history feeds.

Layout:

* ``sources``   -- table readers, the XML feed shredder, XML writers, JDBC reads
* ``functions`` -- column expressions: feed text parsing, keys, file names
* ``operators`` -- DataFrame-to-DataFrame operators (joins, aggregations, ...)
* ``plans``     -- whole jobs that read tables from a folder and run operators
* ``streaming`` -- Structured Streaming versions of ingest and ledger jobs
"""

__all__ = ["schemas", "session"]
