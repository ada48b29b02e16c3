"""quarry: a Spark-native ingestion and data-quality engine.

Sources (CSV, JSON, spreadsheets, Word and PDF page tables, web pages and
HTTP responses) arrive as tables; every operator is ``DataFrame ->
DataFrame``.  A bad source becomes a row with an error, never an exception.
Verdicts, redaction, the attempt ledger and the analytics over it (counts,
histograms, windows, alerts) are all expressed with the DataFrame API so that
Catalyst plans them and the work is spread over the cluster.
"""

__version__ = "0.1.0"
