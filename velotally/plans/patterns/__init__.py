"""Time, travel mode and weather queries, and their reference SQL."""
