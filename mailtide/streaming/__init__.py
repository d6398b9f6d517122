"""Structured Streaming jobs that keep tables up to date as responses and events arrive.

Open events can arrive months late and rows are logged far out of order, so no job uses a watermark.
Results are independent of arrival order, micro-batch boundaries and restarts.
"""
