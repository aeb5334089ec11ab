"""Run a named corpus query from the command line and write its full result as Parquet."""

import argparse
from collections.abc import Sequence

from tallyhouse import llm
from tallyhouse.reports import discover_queries
from tallyhouse.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    queries = discover_queries(llm)
    parser = argparse.ArgumentParser(prog="tallyhouse.llm", description=__doc__)
    parser.add_argument("name", choices=queries)
    parser.add_argument("corpus", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args(argv)
    queries[args.name](build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
