"""Structured Streaming jobs over Parquet files that arrive in a landing directory.

Each call processes the files added since the previous run, commits the results to the tables in
``output_dir`` and returns the stored result. Call it again, from any process, to resume from the checkpoint.
"""
