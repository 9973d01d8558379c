"""Command-line interface for the corpus jobs: `python -m parcelloom.llm JOB DATA_DIR`."""

import argparse

from parcelloom.cli import build_parser, run_in_new_session
from parcelloom.jobs import get_module_jobs
from parcelloom.llm import queries


def build_corpus_parser() -> argparse.ArgumentParser:
    """Build the argument parser for the jobs in `queries`."""
    return build_parser(get_module_jobs(queries), "parcelloom.llm")


if __name__ == "__main__":
    run_in_new_session(build_corpus_parser().parse_args())
