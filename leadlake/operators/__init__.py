"""operators of leadlake."""
