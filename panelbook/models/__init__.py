"""Statistical models fitted to the panel."""
