"""One subcommand per job. Every path may be on any file system that Spark can reach."""

import argparse
import logging
from collections.abc import Sequence

from doorstep.cli import batch, live, models
from doorstep.session import build_session


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="doorstep", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for group in (batch.commands, live.commands, models.commands):
        group.add_to(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("doorstep").setLevel(logging.INFO)
    return args.run(build_session(f"doorstep {args.command}"), args) or 0
