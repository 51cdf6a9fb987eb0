"""plans of leadlake."""
