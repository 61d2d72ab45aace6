"""CLI entry point: ``python -m marksdue.llm <report> <data_dir> [--save <folder>]``."""

import sys

from marksdue.cli import main
from marksdue.llm.queries import REPORTS

sys.exit(main(offered={report.__name__: report for report in REPORTS}))
