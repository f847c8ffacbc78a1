"""Independent DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

from importlib.resources import files


def get_job_sql(job: str) -> str:
    """Return a job's SQL query, which reads from views named after the input tables."""
    return files(__name__).joinpath(f"{job}.sql").read_text(encoding="utf-8")
