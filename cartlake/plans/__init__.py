"""Data lake jobs and reports.

Each is available as a composable function of DataFrames or a `Lake`, and as a ready-to-run query
taking `(spark, data_dir)`. Queries never modify `data_dir`: they write to the shared directory.
"""
