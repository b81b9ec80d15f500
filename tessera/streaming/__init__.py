"""Structured Streaming forms of the arrival-driven jobs.

Each stream reads a folder of Parquet files as they arrive, keeps its progress
and state in a checkpoint folder (so a restart resumes without loss or
repeats), and writes to a file sink; a batch read of the sink gives the result.
"""
