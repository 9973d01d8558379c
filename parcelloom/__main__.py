"""Entry point for `python -m parcelloom` and `spark-submit`."""

from parcelloom.cli import main

if __name__ == "__main__":
    main()
