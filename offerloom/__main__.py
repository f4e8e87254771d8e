"""Run a job: ``python -m offerloom JOB --data-dir DIR``."""

from offerloom.cli import main

if __name__ == "__main__":
    main()
