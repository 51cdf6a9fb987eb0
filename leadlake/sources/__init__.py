"""sources of leadlake."""
