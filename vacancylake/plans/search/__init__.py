"""Search and export queries."""
