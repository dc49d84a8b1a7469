"""DataFrame-to-DataFrame operators of the ingest and its audits."""
