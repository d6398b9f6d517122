"""Audience jobs: targeting, suppression lists, holdout groups and audience similarity."""
