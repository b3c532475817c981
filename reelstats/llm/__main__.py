"""Run a corpus operator on a data folder. Paths may be on any Hadoop storage."""

import argparse
import inspect
from collections.abc import Sequence

from reelstats.llm import queries
from reelstats.registry import discover_queries
from reelstats.runtime.session import start_session
from reelstats.sources.outputs import write_table


def main(argv: Sequence[str] | None = None) -> None:
    """Write a query's result as the table ``<output>/<name>``, or print its first rows."""
    queries_by_name = discover_queries(queries)
    parser = argparse.ArgumentParser(
        prog="python -m reelstats.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name:22}{inspect.getdoc(query)}"
            for name, query in queries_by_name.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=queries_by_name, metavar="name", help="one of the queries below"
    )
    parser.add_argument(
        "--data", required=True, help="the folder with the Parquet tables"
    )
    parser.add_argument("--output", help="the folder for the result and for any shards")
    args = parser.parse_args(argv)

    query = queries_by_name[args.name]
    writes_files = "output_dir" in inspect.signature(query).parameters
    query_kwargs = {"output_dir": args.output} if writes_files else {}
    result = query(start_session(f"reelstats {args.name}"), args.data, **query_kwargs)
    if args.output:
        write_table(result, args.output, args.name)
    else:
        result.show(truncate=60)


if __name__ == "__main__":
    main()
