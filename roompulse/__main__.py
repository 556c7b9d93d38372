"""Entry point for ``python -m roompulse``."""

from roompulse.cli import main

if __name__ == "__main__":
    main()
