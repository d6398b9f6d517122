"""Batch jobs.

Each job is a function that takes DataFrames and thresholds. Its `run_<job>` entry point takes a
SparkSession and a data directory and runs the job with its defaults, writing only to scratch space.
"""
