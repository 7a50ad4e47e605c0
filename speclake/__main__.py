"""Entry point for `python -m speclake` and for `spark-submit`."""

from speclake.cli import main

if __name__ == "__main__":
    main()
