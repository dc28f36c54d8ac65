"""Sources and sinks: table readers, domain-list scans, TSV reports and the fetch stage."""
