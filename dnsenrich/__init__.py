"""Spark-native enrichment of domain names and IP addresses with DNS and threat data.

The package turns raw JSON lookup responses into typed facet tables, derives
record-history, hosting and co-occurrence facets from DNS logs, joins batch or
streaming request lists against those tables, and renders the fields a user
selects either as nested DataFrames or as a flat tab-separated report.  Every
function takes and returns DataFrames; nothing is collected to the driver.
"""

__version__ = "0.1.0"
