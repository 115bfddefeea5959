"""Command-line entry point: `python -m acuity COMMAND`."""

from __future__ import annotations

import json
import logging
import posixpath
import sys
from argparse import Namespace
from collections.abc import Sequence
from pathlib import Path

from acuity.cli.arguments import build_parser
from acuity.cli.commands import Commands
from acuity.errors import ReleaseGateError
from acuity.session import build_session
from acuity.settings import Settings, require
from acuity.sources.files import TABLE_ENTRY

# Exit codes for non-retryable failures. Python exits with 1 on an unhandled exception, which a scheduler may retry.
EXIT_BAD_INPUT = 2
EXIT_REJECTED = 3

INPUT_OPTIONS = (
    "input",
    "corpus",
    "conditions",
    "lexicon",
    "train",
    "test",
    "labels",
    "model",
    "other",
    "metrics",
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, print its report as JSON, and return the exit code."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("acuity").setLevel(logging.INFO)
    try:
        _require_separate_output(options)
        settings = (
            Settings.from_toml(Path(options.settings).read_text("utf-8"))
            if options.settings
            else Settings()
        )
        commands = Commands(build_session(options.local_cores), settings, options)
        report = getattr(commands, options.command.replace("-", "_"))()
    except ReleaseGateError as error:
        print(error, file=sys.stderr)
        return EXIT_REJECTED
    except (ValueError, FileNotFoundError, FileExistsError) as error:
        print(f"error: {error}", file=sys.stderr)
        return EXIT_BAD_INPUT
    if report is not None:
        print(json.dumps(report, indent=2, ensure_ascii=False))
    return 0


def _require_separate_output(options: Namespace) -> None:
    """Reject an output path that is an input or an input's parent table, as Spark clears it before reading."""
    paths = {
        name: posixpath.normpath(value)
        for name, value in vars(options).items()
        if isinstance(value, str)
    }
    for name in paths.keys() & INPUT_OPTIONS:
        table_path = paths[name]
        while table_path != paths.get("output") and TABLE_ENTRY.match(
            posixpath.basename(table_path)
        ):
            table_path = posixpath.dirname(table_path)
        require(table_path != paths.get("output"), f"--output would overwrite --{name}")
