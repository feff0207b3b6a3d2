"""Command-line interface for mining topics from captured posts and writing JSON reports."""

import argparse
from collections.abc import Sequence

from tagweave.jobs.topic_reports import mine_capture, mine_each_capture
from tagweave.operators.mining.topics import DEFAULT_SETTINGS, MiningSettings
from tagweave.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job and print one line per report. Exit with status 2 on invalid arguments."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if not (args.input and args.output):
        parser.error("input and output must not be empty")
    try:
        settings = MiningSettings(args.topics, args.epsilon, args.max_nodes)
    except ValueError as error:
        parser.error(str(error))

    run_job = mine_each_capture if args.each else mine_capture
    reports = run_job(build_session(), args.input, args.output, settings)
    summaries = reports.selectExpr("path", "size(nodes)", "density").orderBy("path")
    for path, n_tags, density in summaries.toLocalIterator():
        print(f"{args.output}/{path}: {n_tags} tags, density {density:.3f}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tagweave",
        description="Find the dense topics among the hashtags of posts, and report each as JSON.",
    )
    parser.add_argument(
        "input", help="posts as JSON Lines: a file, or a folder of parts"
    )
    parser.add_argument(
        "output", help="the folder that gets one folder of reports for each input"
    )
    parser.add_argument(
        "--each",
        action="store_true",
        help="mine every file in the input folder separately",
    )
    parser.add_argument(
        "--topics",
        type=int,
        default=DEFAULT_SETTINGS.topics,
        help="the greatest number of topics (default: %(default)s)",
    )
    parser.add_argument(
        "--epsilon",
        type=float,
        default=DEFAULT_SETTINGS.epsilon,
        help="larger values peel faster and less finely (default: %(default)s)",
    )
    size_group = parser.add_mutually_exclusive_group()
    size_group.add_argument(
        "--max-nodes",
        type=int,
        default=DEFAULT_SETTINGS.max_nodes,
        help="trim each topic towards this many tags (default: %(default)s)",
    )
    size_group.add_argument(
        "--no-cap",
        dest="max_nodes",
        action="store_const",
        const=None,
        help="do not trim topics",
    )
    return parser
