"""Entry point for ``python -m cleanmart``."""

from cleanmart.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
