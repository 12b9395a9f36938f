"""Entry point for ``python -m tablemates``."""

from tablemates.cli import main

if __name__ == "__main__":
    main()
