"""Data sources: stored tables, exported sheets and the scheduling service."""
