"""DataFrame-in, DataFrame-out operators: ingestion, lookups, enrichment, reports and log-derived facets."""
