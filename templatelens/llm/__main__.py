"""Run a corpus job by name: ``python -m templatelens.llm JOB DATA_DIR [options]``."""

from templatelens.cli import main
from templatelens.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
