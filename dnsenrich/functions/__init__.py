"""Column-expression helpers: JSON shape checks, report text formats, IPv4 and name rules."""
