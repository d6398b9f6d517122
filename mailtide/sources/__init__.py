"""Data sources: stored tables, response logs and the mailing service API."""
