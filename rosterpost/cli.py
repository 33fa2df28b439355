"""Command-line interface. See ``python -m rosterpost --help``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from rosterpost.plans.lists import SAMPLE_SEED
from rosterpost.queries.catalog import QUERIES
from rosterpost.queries.lists import publish_from_csv
from rosterpost.session import create_session
from rosterpost.sources.deliveries import read_delivery_folder
from rosterpost.sources.exports import Tables
from rosterpost.sources.layouts import EXPORTS
from rosterpost.sources.releases import Releases
from rosterpost.streaming import tables as live
from rosterpost.streaming.export_feeds import ExportFeed, catch_up_feeds
from rosterpost.streaming.intake import FileIntake
from rosterpost.streaming.jobs import Feeds, StreamJob
from rosterpost.streaming.opt_outs import OptOutFeed

STREAMS: dict[str, Callable[[Feeds, Tables, str], StreamJob]] = {
    "export_intake": lambda feeds, _, state_dir: FileIntake(feeds.files, state_dir),
    "daily_deliveries": lambda feeds, _, state_dir: live.daily_deliveries(
        feeds.files, state_dir
    ),
    "personal_contacts": lambda feeds, _, state_dir: live.personal_contacts(
        feeds.contacts, state_dir
    ),
    "home_addresses": lambda feeds, _, state_dir: live.home_addresses(
        feeds.addresses, state_dir
    ),
    "member_flags": lambda feeds, _, state_dir: live.member_flags(
        feeds.positions, feeds.enrolments, state_dir
    ),
    "work_matches": lambda feeds, static, state_dir: live.work_matches(
        feeds.contacts, feeds.jobs, static.codes, state_dir
    ),
    "opt_outs": lambda feeds, static, state_dir: OptOutFeed(
        feeds.contacts, static.prior_contacts, state_dir
    ),
}


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return name, value


def _publish_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return publish_from_csv(
        spark,
        args.exports,
        args.output,
        args.seed,
        dict(args.header),
        args.multi_line,
        dict(args.input),
    )


def _run_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    result = QUERIES[args.query](spark, args.tables, **args.options)
    if args.save is None:
        return result
    result.write.parquet(args.save)
    return spark.read.parquet(args.save)


def _gather_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    read_delivery_folder(spark, args.deliveries).write.parquet(
        f"{args.tables}/export_files.parquet"
    )
    return Tables(spark, args.tables).files.groupBy("export_name").count()


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = STREAMS[args.job](
        Feeds(spark, args.tables), Tables(spark, args.tables), args.state
    )
    job.start(args.every).awaitTermination()
    return job.read()


def _feeds_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    feeds = Feeds(spark, args.tables)
    return catch_up_feeds(
        spark,
        [
            ExportFeed(feeds, layout, f"{args.state}/{layout.name}")
            for layout in EXPORTS
        ],
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rosterpost", description="Mailing lists from membership exports."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="name and describe the queries")

    publish = commands.add_parser(
        "publish", help="turn CSV exports into both lists and a sample"
    )
    publish.add_argument(
        "exports", help="folder of CSV exports, lookups and header map"
    )
    publish.add_argument("output", help="folder under which a new release is written")
    publish.add_argument(
        "--seed", type=int, default=SAMPLE_SEED, help="seed of the sample"
    )
    publish.add_argument(
        "--header",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="COLUMN=HEADER",
        help="an unusual header",
    )
    publish.add_argument(
        "--input",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="NAME=PATH",
        help="an input kept elsewhere",
    )
    publish.add_argument(
        "--multi-line",
        action="store_true",
        help="fields may hold line breaks; files are not split",
    )
    publish.set_defaults(action=_publish_command)

    current = commands.add_parser(
        "current", help="print the folder of the release that is served"
    )
    current.add_argument("output", help="folder under which releases are written")
    current.add_argument(
        "--superseded", action="store_true", help="print the earlier releases instead"
    )

    run = commands.add_parser("run", help="run a query over a folder of Parquet tables")
    run.add_argument("query", choices=QUERIES, metavar="query")
    run.add_argument("tables", help="folder of Parquet tables")
    run.add_argument("--output", help="where a query that writes files publishes them")
    run.add_argument("--save", help="new Parquet folder for the returned rows")
    run.add_argument(
        "--set",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="NAME=NUMBER",
        help="e.g. seed=7",
    )
    run.set_defaults(action=_run_command)

    gather = commands.add_parser(
        "gather", help="store delivered CSV files as the table export_files"
    )
    gather.add_argument("deliveries", help="folder of <export name>/<file id>.csv")
    gather.add_argument("tables", help="folder of Parquet tables")
    gather.set_defaults(action=_gather_command)

    stream = commands.add_parser(
        "stream", help="keep a table current as Parquet files arrive"
    )
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "tables", help="folder in whose <table>.parquet folders the files arrive"
    )
    stream.add_argument("state", help="folder for the result and the checkpoint")
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, e.g. '1 minute'; else stop when caught up",
    )
    stream.set_defaults(action=_stream)

    feeds = commands.add_parser(
        "feeds",
        help="store each export's new Parquet files, stopping at incomplete ones",
    )
    feeds.add_argument(
        "tables", help="folder in whose <export>.parquet folders the files arrive"
    )
    feeds.add_argument("state", help="folder for the stored tables and the checkpoints")
    feeds.set_defaults(action=_feeds_command)
    return parser


def _query_options(args: argparse.Namespace) -> dict[str, int | str]:
    """Build the keyword arguments for the selected query, raising ``ValueError`` for unsupported ones."""
    options: dict[str, int | str] = {name: int(value) for name, value in args.set}
    if args.output:
        options["output"] = args.output
    if (
        unknown := options.keys()
        - inspect.signature(QUERIES[args.query]).parameters.keys()
    ):
        raise ValueError(f"{args.query} does not take {', '.join(sorted(unknown))}")
    return options


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:27} {inspect.getdoc(query).splitlines()[0]}")
        return
    if args.command == "current":
        releases = Releases(create_session(args.master), args.output)
        print(
            *(releases.superseded() if args.superseded else [releases.current()]),
            sep="\n",
        )
        return
    if args.command == "run":
        try:
            args.options = _query_options(args)
        except ValueError as error:
            parser.error(str(error))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("rosterpost").setLevel(logging.INFO)
    args.action(create_session(args.master), args).show()
