"""Command-line entry point for this package's queries: ``python -m kerbflow.llm``."""

from kerbflow.catalog import get_module_jobs
from kerbflow.cli import main
from kerbflow.llm import queries

if __name__ == "__main__":
    main(offered=get_module_jobs(queries))
