"""Whole jobs: ingestion, report writing, facet derivation and stored-table upkeep."""
