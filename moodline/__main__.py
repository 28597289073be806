"""Entry point for ``python -m moodline``."""

from moodline.cli import main

if __name__ == "__main__":
    main()
