"""Entry point for `python -m vaultwright` and for `spark-submit`."""

from vaultwright.cli import main

if __name__ == "__main__":
    main()
