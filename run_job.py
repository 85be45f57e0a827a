"""Entry point for ``spark-submit``. Takes the same arguments as ``python -m tabulearn``."""

from tabulearn.__main__ import main

if __name__ == "__main__":
    main()
