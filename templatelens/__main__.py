"""Command-line entry point; see :mod:`templatelens.cli`."""

from templatelens.cli import main

if __name__ == "__main__":
    main()
