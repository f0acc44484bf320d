"""Entry point for `python -m covisit` and spark-submit."""

from covisit.cli import main

if __name__ == "__main__":
    main()
