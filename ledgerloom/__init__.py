"""ledgerloom: ingest, validate and audit fixed-width payment books with Spark.

A *book* is an ISO-8859-1 text file holding one header record followed by
fixed-width detail records.  The library turns any number of delivered books
into verdicts, typed header and entry tables with exact decimal amounts, stable
record positions and a content fingerprint per payment, and offers audits over
the stored tables.  Every step is a DataFrame transformation, so the same code
runs on a laptop and on a large cluster.
"""

__version__ = "0.1.0"
