"""Plan requests, fetch and land responses, and read the landed data."""
