"""Predefined jobs over the standard tables.

Each public function takes a SparkSession and the data directory and returns a DataFrame.
Jobs that write also take an `output_dir`, which defaults to a new directory in the shared scratch
space. Where a job can be expressed in plain SQL, the matching `*_sql` module has the DuckDB query.
"""
