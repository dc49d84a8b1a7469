"""Sinks: the stored spine tables, recorded outcomes and database export."""
