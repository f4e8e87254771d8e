"""``python -m offerloom.llm JOB``: the corpus jobs on the command line."""

from offerloom import cli
from offerloom.llm import jobs

if __name__ == "__main__":
    cli.main(modules=[jobs])
