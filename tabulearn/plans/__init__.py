"""End-to-end jobs. Each takes a SparkSession and a data directory, and returns a DataFrame.

Jobs that also produce artifacts, such as a fitted model, accept an ``artifact_dir`` to save them
in. Their docstrings list the subdirectories they write.
"""
