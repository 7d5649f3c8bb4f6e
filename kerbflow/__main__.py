"""Entry point for ``python -m kerbflow JOB ...`` and ``spark-submit``."""

from kerbflow.cli import main

if __name__ == "__main__":
    main()
