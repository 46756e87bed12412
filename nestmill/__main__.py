"""Entry point for ``python -m nestmill``."""

from nestmill.cli import main

if __name__ == "__main__":
    main()
