"""Keyword monitoring on Spark: poll, ingest, train, process and report."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Sequence

from pyspark.sql import SparkSession

from chattergauge.cli import feeds, live, results, training
from chattergauge.cli.arguments import command
from chattergauge.queries.catalog import discover_queries
from chattergauge.session import build_session


@command("name", "data", "--output")
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query against a data directory and display or write the result."""
    queries = discover_queries()
    if args.name not in queries:
        raise SystemExit(f"there is no query {args.name}; `query --help` lists them")
    result = queries[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


COMMANDS = (
    *feeds.COMMANDS,
    *training.COMMANDS,
    *results.COMMANDS,
    *live.COMMANDS,
    query,
)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="chattergauge", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for cmd in COMMANDS:
        help_text = cmd.action.__doc__
        cmd.configure(
            subparsers.add_parser(cmd.name, help=help_text, description=help_text)
        )

    query_parser = subparsers.choices[query.name]
    query_parser.formatter_class = RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name}\n    {fn.__doc__}" for name, fn in discover_queries().items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("chattergauge").setLevel(logging.INFO)
    streaming_query = args.action(build_session(f"chattergauge {args.command}"), args)
    if streaming_query is not None:
        streaming_query.awaitTermination()
