"""All jobs and reports, exposed as ``(spark, data_dir)`` functions over a single dataset.

These functions never modify the dataset: jobs that write use a copy in the shared scratch
directory. Each ``..._SQL`` constant is a DuckDB reference query for the function below it. The
reference queries are not optimized for scale; the tests check that both return the same result.
"""
