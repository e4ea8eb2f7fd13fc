"""Run one corpus query on a data directory: ``python -m wattweave.llm NAME DATA_DIR OUTPUT``."""

import argparse
import inspect
from collections.abc import Sequence

from wattweave.llm import queries
from wattweave.session import build_session

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and function is not queries.read_corpus
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query and write its result as Parquet."""
    query_help = "\n".join(
        f"  {name}\n      {function.__doc__}" for name, function in QUERIES.items()
    )
    parser = argparse.ArgumentParser(
        prog="python -m wattweave.llm",
        epilog=f"names:\n{query_help}",
        formatter_class=argparse.RawTextHelpFormatter,
    )
    parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of the names below"
    )
    parser.add_argument(
        "data_dir",
        help="folder that holds documents.parquet, pages.parquet or embeddings.parquet",
    )
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args(argv)
    QUERIES[args.name](build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
