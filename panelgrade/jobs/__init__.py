"""Batch jobs. Each takes DataFrames and output directories, and can be rerun if interrupted."""
