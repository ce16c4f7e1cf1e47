"""Entry point for ``python -m tripstrata`` and spark-submit."""

from tripstrata.cli import main

if __name__ == "__main__":
    main()
