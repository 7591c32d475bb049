"""Entry point for `python -m billwright` and `spark-submit`."""

from billwright.cli import main

if __name__ == "__main__":
    main()
