"""CLI entry point for `python -m kerbcount` and spark-submit."""

from kerbcount.cli import main

if __name__ == "__main__":
    main()
