"""Route impact queries and their reference SQL."""
