"""Command-line interface: ``python -m casewise.llm JOB DATA_DIR [--save FOLDER]``."""

from casewise.cli import main
from casewise.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
