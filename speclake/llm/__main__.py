"""Entry point for `python -m speclake.llm` and for `spark-submit`."""

from speclake.llm.cli import main

if __name__ == "__main__":
    main()
