"""Structured Streaming jobs: enrichment, ingestion and log-derived facets kept current as data arrives.

Every job reads its input with ``readStream`` and processes micro-batches in
``foreachBatch``.  Each batch writes to locations named by its batch id and
builds stored state from the newest committed state below that id, so a batch
replayed after a restart rewrites the same output: no loss, no double count.
"""
