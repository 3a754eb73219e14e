"""Load, clean, analyse and report layoff events."""

import inspect
import json
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pinkslip import schemas
from pinkslip.jobs.analysis import run_analysis
from pinkslip.jobs.export import export_marts, refresh_report
from pinkslip.jobs.incremental import IncrementalMarts
from pinkslip.jobs.intake import ReadOptions
from pinkslip.jobs.load import load_clean_table
from pinkslip.jobs.merge import read_current_reports, merge_corrections
from pinkslip.jobs.publish import publish_views
from pinkslip.jobs.rebuild import rebuild, reconcile_totals_by_date
from pinkslip.jobs.slicing import run_slice_requests, query_slice
from pinkslip.operators.analysis import union_reports
from pinkslip.operators.measures import Filters
from pinkslip.operators.saved_requests import SLICE_BUILDERS
from pinkslip.plans.index import QUERIES
from pinkslip.sources import catalog
from pinkslip.sources.tables import CHANGE_FEED, DELIVERED_RECORDS, RAW_EVENTS
from pinkslip.streaming import events, feed
from pinkslip.streaming.deliveries import LiveDeliveredFacts

Command = Callable[[SparkSession, Namespace], DataFrame | None]

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Let Spark coalesce small partitions of cached DataFrames, so small inputs produce few output files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

# Maps each stream name to its table class and input source.
_STREAMS = {
    "clean_table": (events.LiveCleanTable, RAW_EVENTS),
    "rolling_trend": (events.LiveRollingTrend, RAW_EVENTS),
    "country_summary": (events.LiveCountrySummary, RAW_EVENTS),
    "company_rankings": (events.LiveCompanyRankings, RAW_EVENTS),
    "delivered_facts": (LiveDeliveredFacts, DELIVERED_RECORDS),
    "corrected_totals": (feed.LiveCorrectedTotals, CHANGE_FEED),
    "feed_monitor": (feed.LiveFeedMonitor, CHANGE_FEED),
}


def _get_read_options(args: Namespace) -> ReadOptions:
    return ReadOptions(args.extra_column, args.all_columns, args.date_format)


def _load(spark: SparkSession, args: Namespace) -> None:
    """Clean input CSV files for analysis, overwrite the clean table and verify the load."""
    load_clean_table(
        spark, args.input, args.table, args.folder, _get_read_options(args)
    )


def _run_analyse(spark: SparkSession, args: Namespace) -> DataFrame:
    """Profile, clean, load and audit input CSV files, then build the five standard reports."""
    return union_reports(
        run_analysis(
            spark, args.input, args.output, args.table, _get_read_options(args)
        ).reports
    )


def _run_publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Create the five catalog views over the clean table."""
    catalog.attach_table(spark, args.table, args.folder)
    return publish_views(spark, args.table)


def _run_sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a SQL statement with named parameters against the clean table and its views."""
    catalog.attach_table(spark, args.table, args.folder)
    catalog.register_views(spark, args.table, temporary=True)
    return catalog.run_sql(
        spark,
        args.statement,
        {name: _parse_json_or_text(value) for name, value in args.param},
    )


def _run_slice(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run one slice query against the clean table with the given parameters."""
    catalog.attach_table(spark, args.table, args.folder)
    slice_params = (
        args.of_industry,
        args.of_country,
        args.from_year,
        args.to_year,
        args.top,
    )
    return query_slice(spark, args.table, args.slice, *slice_params)


def _run_answer(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a batch of saved slice requests against the clean table."""
    catalog.attach_table(spark, args.table, args.folder)
    requests_df = spark.read.schema(schemas.REQUESTS).parquet(args.requests)
    return run_slice_requests(
        args.table, requests_df, args.only or list(SLICE_BUILDERS)
    )


def _run_export(spark: SparkSession, args: Namespace) -> None:
    """Clean input CSV files for reporting and write the six CSV marts."""
    export_marts(
        spark, args.input, args.output, ReadOptions(date_formats=args.date_format)
    )


def _run_rebuild(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read input CSV files once, rebuild the clean table and the marts, and reconcile their totals by date."""
    rebuild(spark, args.input, args.output, args.table, _get_read_options(args))
    return reconcile_totals_by_date(spark, args.output, args.table).orderBy("date")


def _run_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Evaluate the 22 measures over exported marts. Filters apply to the fact mart."""
    filters = Filters.picking(
        industry=args.industry, year=args.year, country=args.country
    )
    return refresh_report(spark, args.marts, {"mart_fact": filters})


def _run_refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Incrementally load new files into the fact table and the yearly mart."""
    marts = IncrementalMarts(spark, args.store)
    marts.refresh(args.input, args.received_before, args.date_format)
    return marts.yearly_trend()


def _run_merge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge a batch of editorial changes into the current reports table."""
    merge_corrections(spark.read.schema(schemas.FEED).parquet(args.changes), args.store)
    return read_current_reports(spark, args.store)


def _run_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Stream new files from a data folder into a table, resuming from the previous run."""
    table_cls, source = _STREAMS[args.stream]
    table_kwargs = (
        {"data_dir": args.data_dir} if table_cls is LiveDeliveredFacts else {}
    )
    table = table_cls(spark, args.store, **table_kwargs)
    table.start(source.stream(spark, args.data_dir), args.every).awaitTermination()
    return table.read()


def _run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query against a data folder."""
    return QUERIES[args.query](spark, args.data_dir)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not (key and separator):
        raise ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return key, value


def _parse_json_or_text(text: str) -> object:
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return text


def _repeatable_option(help_text: str, **kwargs: object) -> dict[str, object]:
    return {
        "action": "append",
        "default": [],
        "help": f"{help_text}; may be repeated",
        **kwargs,
    }


_ARGUMENTS = {
    "input": {
        "help": "a CSV file, a folder of them, or a data folder with landed deliveries"
    },
    "output": {"help": "the folder to write to; earlier output in it is replaced"},
    "store": {"help": "the folder in which the job keeps its tables from run to run"},
    "table": {"help": "the name of the clean table in the catalog"},
    "marts": {"help": "the output folder of an export"},
    "changes": {"help": "Parquet files with changes to reports"},
    "data_dir": {"help": "the folder with the input tables"},
    "statement": {"help": "Spark SQL with :name parameters"},
    "stream": {"choices": _STREAMS},
    "slice": {"choices": SLICE_BUILDERS},
    "requests": {"help": "Parquet files with saved slice requests"},
    "query": {
        "choices": QUERIES,
        "metavar": "query",
        "help": "a name that the list command shows",
    },
    "--folder": {
        "help": "the folder that holds the table, by default in the warehouse"
    },
    "--extra-column": _repeatable_option("a further CSV column to carry along as text"),
    "--all-columns": {
        "action": "store_true",
        "help": "carry every further CSV column along as text",
    },
    "--date-format": _repeatable_option(
        "a further form of dates, as a Spark pattern such as dd.MM.yyyy"
    ),
    "--of-industry": {
        "default": "%",
        "help": "a name for the sector slice, and otherwise a pattern in any case",
    },
    "--of-country": {
        "default": "%",
        "help": "a name for the region slice, and otherwise a pattern in any case",
    },
    "--from-year": {"type": int, "default": 1, "help": "the first year of the slice"},
    "--to-year": {"type": int, "default": 9999, "help": "the last year of the slice"},
    "--top": {
        "type": int,
        "default": 10,
        "help": "the length of the sector slice; negative for all rows",
    },
    "--only": _repeatable_option(
        "a slice to answer instead of all five", choices=SLICE_BUILDERS
    ),
    "--param": _repeatable_option(
        "a parameter, as JSON or else as text",
        type=_parse_key_value,
        metavar="NAME=VALUE",
    ),
    "--industry": _repeatable_option("an industry to pick"),
    "--year": _repeatable_option("a year to pick", type=int),
    "--country": _repeatable_option("a country to pick"),
    "--received-before": {
        "type": datetime.fromisoformat,
        "help": "leave later files for another run",
    },
    "--every": {
        "help": "keep running at an interval such as '5 minutes', instead of stopping when done"
    },
    "--conf": _repeatable_option(
        "a Spark setting", type=_parse_key_value, metavar="NAME=VALUE"
    ),
    "--rows": {
        "type": int,
        "default": 50,
        "help": "how many rows of the result to show",
    },
    "--save": {
        "help": "write the whole result to this new folder as Parquet, instead of showing it"
    },
}

_READ_ARGS = ("--extra-column", "--all-columns", "--date-format")
_SLICE_ARGS = ("--of-industry", "--of-country", "--from-year", "--to-year", "--top")
_RESULT_ARGS = ("--rows", "--save")
_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {
    "load": (_load, ("input", "table", "--folder", *_READ_ARGS)),
    "analyse": (_run_analyse, ("input", "output", "table", *_READ_ARGS, *_RESULT_ARGS)),
    "publish": (_run_publish, ("table", "--folder", *_RESULT_ARGS)),
    "sql": (_run_sql, ("table", "statement", "--param", "--folder", *_RESULT_ARGS)),
    "slice": (_run_slice, ("table", "slice", *_SLICE_ARGS, "--folder", *_RESULT_ARGS)),
    "answer": (_run_answer, ("table", "requests", "--only", "--folder", *_RESULT_ARGS)),
    "export": (_run_export, ("input", "output", "--date-format")),
    "rebuild": (_run_rebuild, ("input", "output", "table", *_READ_ARGS, *_RESULT_ARGS)),
    "report": (
        _run_report,
        ("marts", "--industry", "--year", "--country", *_RESULT_ARGS),
    ),
    "refresh": (
        _run_refresh,
        ("input", "store", "--received-before", "--date-format", *_RESULT_ARGS),
    ),
    "merge": (_run_merge, ("changes", "store", *_RESULT_ARGS)),
    "stream": (_run_stream, ("stream", "data_dir", "store", "--every", *_RESULT_ARGS)),
    "query": (_run_query, ("query", "data_dir", *_RESULT_ARGS)),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="pinkslip", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="Show the ready-made queries.")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in (*arguments, "--conf"):
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the selected command, and show or save its result."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:28}{inspect.getdoc(query)}")
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("pinkslip").setLevel(logging.INFO)
    builder = SparkSession.builder.appName("pinkslip").config(
        map=_SESSION_DEFAULTS | dict(args.conf)
    )
    result_df = args.run(builder.getOrCreate(), args)
    if result_df is None:
        return
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.rows, truncate=False, vertical=args.command == "report")
