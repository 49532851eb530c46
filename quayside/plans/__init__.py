"""Batch jobs that read raw input and write Parquet."""
