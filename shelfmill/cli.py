"""Command-line interface: `python -m shelfmill --help`, or `spark-submit shelfmill/__main__.py` on a cluster."""

import argparse
import ast
import dataclasses
import logging
from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession

from shelfmill import catalogue, schemas
from shelfmill.operators.vocabulary import Vocabulary
from shelfmill.plans import changes, dirtying, loads, serving
from shelfmill.plans.cleaning import Bounds, CleaningRules
from shelfmill.plans.inventory import Inventory, run_requests
from shelfmill.plans.spelling import MAX_COMPANY_DISTANCE
from shelfmill.plans.star import Star, StarStore
from shelfmill.session import build_session
from shelfmill.sources.csv_files import read_export
from shelfmill.sources.csv_lines import LATIN_1, UTF_8
from shelfmill.sources.database import Database
from shelfmill.sources.versioned import Table, publish
from shelfmill.streaming import changes as change_streams
from shelfmill.streaming import listings, requests, topics
from shelfmill.streaming.batches import read_parquet_stream
from shelfmill.streaming.csv_intake import CsvIngestor

# Parquet file streams, by name: (table that defines the source schema, loader for the reference data from
# the input tables, function that starts the streaming query).
STREAMS = {
    "listings": ("laptop_feed", CleaningRules.read, listings.start_load),
    "daily-quality": ("laptop_feed", CleaningRules.read, listings.start_daily_quality),
    "changes": ("laptop_changes", Star.read, change_streams.start_upserts),
    "company-prices": (
        "laptop_changes",
        Star.read,
        change_streams.start_company_prices,
    ),
    "requests": ("lookup_requests", Inventory.read, requests.start_answering),
    "tag-popularity": ("posts", None, topics.start_tag_popularity),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show the first rows of its result, optionally saving the full result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command is _list_jobs:
        return _list_jobs()
    try:
        _validate_args(args)
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(message)s")
    logging.getLogger("shelfmill").setLevel(
        logging.WARNING if args.quiet else logging.INFO
    )
    result_df = args.command(build_session(args.master), args)
    if result_df is not None:
        display_df = publish(result_df, args.save) if args.save else result_df
        display_df.show(args.rows, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfmill", description="Clean, load and analyse listings and posts."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("jobs", help=_list_jobs.__doc__).set_defaults(
        command=_list_jobs
    )

    def add_command(
        name: str, handler: object, **positional_args: str
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for arg_name, help_text in positional_args.items():
            sub.add_argument(arg_name, help=help_text)
        sub.add_argument("--master", help="Spark master, unless spark-submit names it")
        sub.add_argument(
            "--save", metavar="TABLE", help="write the whole result as this table"
        )
        sub.add_argument(
            "--rows", type=int, default=20, help="how many rows of the result to show"
        )
        sub.add_argument(
            "--quiet",
            action="store_true",
            help="don't print the reports that are written",
        )
        sub.set_defaults(command=handler)
        return sub

    run = add_command(
        "run",
        _run,
        job="a name from `shelfmill jobs`",
        data_dir="the folder of input tables",
    )
    run.add_argument(
        "options",
        nargs="*",
        metavar="NAME=VALUE",
        help="such as output=/out or bounds.max_inches=17",
    )

    load = add_command(
        "load-csv",
        _load_csv,
        files="a CSV file of listings, or a folder of them",
        star="the target",
    )
    serve = add_command(
        "serve-csv",
        _serve_csv,
        files="exported listings",
        url="the database",
        output="for the reports",
    )
    for sub, encoding in ((load, LATIN_1), (serve, UTF_8)):
        sub.add_argument(
            "--companies",
            nargs="+",
            required=True,
            metavar="NAME",
            help="the makers' right spellings",
        )
        sub.add_argument(
            "--encoding", type=str.upper, choices=[LATIN_1, UTF_8], default=encoding
        )
        _add_limit_arguments(sub)
    load.add_argument(
        "--dirtied",
        action="store_true",
        help="the files were written by dirtify_inventory",
    )

    add_command(
        "answer",
        _answer,
        stock="the stock file, as CSV",
        requests="Parquet files",
        output="the target",
    )
    sql = add_command(
        "sql",
        _sql,
        star="a loaded star",
        query="Spark SQL over laptop, cpu, gpu and screen_resolution",
    )
    sql.add_argument(
        "--database", action="store_true", help="the star is a URL that `send` wrote to"
    )
    add_command(
        "send", _send, star="a loaded star", url="postgresql://... or sqlite://<path>"
    )
    add_command("show", _show, table="a report, quarantine or other result table")
    add_command("obsolete", _obsolete, table="a table that is written again and again")

    watch = add_command("watch", _watch)
    watch.add_argument("stream", choices=["csv", *STREAMS])
    watch.add_argument("landing", help="the folder in which the files arrive")
    watch.add_argument(
        "output", help="the target, which also keeps the stream's progress"
    )
    watch.add_argument(
        "--data-dir",
        help="the input tables with the makers, star or inventory that it needs",
    )
    watch.add_argument(
        "--every", help="keep running, with a batch this often, such as '1 minute'"
    )
    _add_limit_arguments(watch)
    return parser


def _add_limit_arguments(parser: argparse.ArgumentParser) -> None:
    limits = parser.add_argument_group("limits for cleaning listings")
    limits.add_argument(
        "--max-distance",
        type=int,
        default=MAX_COMPANY_DISTANCE,
        help="most edits to correct",
    )
    for field in dataclasses.fields(Bounds):
        limits.add_argument(
            f"--{field.name.replace('_', '-')}", type=field.type, default=field.default
        )


def _parse_limits(args: argparse.Namespace) -> tuple[int, Bounds]:
    return args.max_distance, Bounds(
        *(getattr(args, field.name) for field in dataclasses.fields(Bounds))
    )


def _validate_args(args: argparse.Namespace) -> None:
    """Validate the arguments before starting Spark."""
    if args.command is _run:
        if args.job not in catalogue.jobs():
            raise ValueError(
                f"There is no job {args.job!r}; `shelfmill jobs` lists them."
            )
        _parse_job_options(catalogue.jobs()[args.job], args.options)
    if (
        args.command is _watch
        and args.stream != "csv"
        and STREAMS[args.stream][1]
        and not args.data_dir
    ):
        raise ValueError(f"The stream {args.stream!r} needs --data-dir.")


def _parse_job_options(
    job: catalogue.Job, assignments: Sequence[str]
) -> dict[str, object]:
    """Parse NAME=VALUE pairs. If an option's default is a dataclass, NAME.FIELD=VALUE overrides a single field."""
    defaults, overrides = catalogue.options(job), {}
    for assignment in assignments:
        key, separator, value = assignment.partition("=")
        name, _, field = key.partition(".")
        if (
            not separator
            or name not in defaults
            or (field and not hasattr(defaults[name], field))
        ):
            raise ValueError(
                f"Cannot set {assignment!r}. The job takes: {', '.join(defaults) or 'no options'}."
            )
        if field:
            overrides[name] = dataclasses.replace(
                overrides.get(name, defaults[name]), **{field: _parse_literal(value)}
            )
        else:
            overrides[name] = value if defaults[name] is None else _parse_literal(value)
    return overrides


def _parse_literal(text: str) -> object:
    try:
        return ast.literal_eval(text)
    except (ValueError, SyntaxError):
        return text


def _list_jobs() -> None:
    """List the jobs available to `run`."""
    for module, jobs in groupby(
        catalogue.jobs().values(), key=lambda job: job.__module__
    ):
        print(module)
        for job in jobs:
            print(f"  {job.__name__:34}{catalogue.get_job_description(job)}")


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a job on a folder of input tables."""
    job = catalogue.jobs()[args.job]
    return job(spark, args.data_dir, **_parse_job_options(job, args.options))


def _load_csv(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Clean and split CSV listings, upsert them into a star schema, and export it."""
    rules = CleaningRules(Vocabulary.of(spark, args.companies), *_parse_limits(args))
    if args.dirtied:
        dirty_df = read_export(spark, args.files, dirtying.DIRTY_LISTING_SCHEMA).select(
            schemas.NUMBERED_LISTING.names
        )
        return loads.load_and_export(dirty_df, rules, args.star).detail()
    return loads.load_csv(spark, args.files, rules, args.star, args.encoding).detail()


def _serve_csv(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Clean and split exported CSV listings, upsert them into a relational database, and rank its prices."""
    rules = CleaningRules(Vocabulary.of(spark, args.companies), *_parse_limits(args))
    database = Database.from_url(args.url)
    return serving.load_csv_into_database(
        spark, args.files, args.encoding, database, rules, args.output
    )


def _answer(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Process a batch of lookup requests against a CSV inventory file."""
    requests_df = spark.read.schema(schemas.TABLES["lookup_requests"]).parquet(
        args.requests
    )
    return run_requests(
        Inventory.from_csv(spark, args.stock, args.output), requests_df, args.output
    )


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a SQL query against a loaded star schema."""
    if args.database:
        return changes.read_from_database(spark, Database.from_url(args.star)).sql(
            args.query
        )
    return StarStore.open(spark, args.star).read().sql(args.query)


def _send(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert a loaded star schema into a relational database."""
    changes.write_to_database(
        StarStore.open(spark, args.star).read(), Database.from_url(args.url)
    )


def _show(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show a job's output table."""
    return Table(spark, args.table).read()


def _obsolete(spark: SparkSession, args: argparse.Namespace) -> None:
    """List a table's obsolete folders, which a retention job may delete while the table is not in use."""
    for folder in Table(spark, args.table).obsolete_folders():
        print(folder)


def _watch(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Process files from a landing folder, resuming from the last checkpoint."""
    if args.stream == "csv":
        query = CsvIngestor(spark, args.output).watch(args.landing, args.every)
    else:
        table, loader, start = STREAMS[args.stream]
        limits = _parse_limits(args) if loader == CleaningRules.read else ()
        ref_data = [loader(spark, args.data_dir, *limits)] if loader else []
        query = start(
            read_parquet_stream(spark, args.landing, schemas.TABLES[table]),
            *ref_data,
            args.output,
            args.every,
        )
    query.awaitTermination()
    # Tag popularity is stored as deltas, which `show` would list without aggregating.
    return (
        topics.tag_popularity(spark, args.output).read()
        if args.stream == "tag-popularity"
        else None
    )
