"""Structured Streaming jobs over arriving feed files and weekly releases.

Each job reads a folder that receives Parquet files of one input table,
keeps its state in the query's checkpoint, and writes every micro-batch
idempotently keyed by batch id, so a restart resumes after the last
committed batch without losing or repeating rows. ``run_*`` functions process
everything available and return the final table; ``start_*`` functions leave
the query running.
"""
