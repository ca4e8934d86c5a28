"""Statistical models of flows and counts."""
