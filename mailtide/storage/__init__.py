"""Writes to shared storage that tolerate task failures, executor loss and interrupted runs."""
