"""End-to-end batch jobs.

Every public function here takes ``(spark, tables_dir, ...)``: the session
and the folder that holds the input tables as ``<name>.parquet``. It
returns the job's result as a DataFrame; ``run_*`` variants also write the
job's outputs to paths given as arguments.
"""

from importlib import resources


def reference_sql(name: str) -> str | None:
    """The DuckDB statement that states the result of query ``name``, if one
    was written (``<name>.sql`` beside the plan modules). It reads the input
    tables as views of the same names."""
    f = resources.files(__name__).joinpath(f"{name}.sql")
    return f.read_text() if f.is_file() else None
