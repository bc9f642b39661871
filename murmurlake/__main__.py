"""The entry point for `python -m murmurlake` and for spark-submit."""

from murmurlake.cli import main

if __name__ == "__main__":
    main()
