"""CLI entry point. Run ``python -m campusworks`` or pass this file to ``spark-submit``."""

from campusworks.cli import main

if __name__ == "__main__":
    main()
