"""Entry point for `python -m gradetrail` and for spark-submit."""

from gradetrail.cli import main

if __name__ == "__main__":
    main()
