"""Entry point for ``python -m tunelift`` and spark-submit."""

from tunelift.cli import main

if __name__ == "__main__":
    main()
