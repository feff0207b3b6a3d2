"""Run a predefined query and write its result to a new Parquet table."""

import argparse
from collections.abc import Sequence

from tagweave.plans import catalog
from tagweave.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query specified on the command line."""
    parser = argparse.ArgumentParser(prog="tagweave.plans", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in catalog.queries().items():
        subparser = subparsers.add_parser(name, help=query.__doc__.replace("%", "%%"))
        subparser.add_argument("data_dir", help="the folder of input tables")
        subparser.add_argument(
            "output", help="where to write the result; must not exist yet"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
