"""Entry point for ``spark-submit``; takes the same arguments as ``python -m tablemates``."""

from tablemates.cli import main

if __name__ == "__main__":
    main()
