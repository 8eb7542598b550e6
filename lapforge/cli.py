"""Command-line interface to load, build, test and analyse a lap warehouse.

Commands exit with 0 on success (including when there is nothing to do), 1 if the job
failed, and 3 if the job ran but a data test failed.
"""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from lapforge.folders import qualify_path
from lapforge.models.tables import CURRENT_RACE_PACE, LATEST, MODELS, RAW
from lapforge.operators.lineage import scratch_scope
from lapforge.plans import build, corrections, load
from lapforge.plans.deploy import deploy, describe_deployment
from lapforge.plans.refresh import refresh
from lapforge.plans.reload import MIN_OFFERED_SHARE, reload_rounds
from lapforge.plans.reports import REPORTS, publish_report
from lapforge.quality.suite import SEASONS, CheckResult, check_warehouse
from lapforge.schemas import to_ddl
from lapforge.session import create_session
from lapforge.sources.inputs import Inputs
from lapforge.sources.landing import read_landing
from lapforge.sources.managed import ManagedWarehouse
from lapforge.sources.warehouse import SchemaNames, Warehouse
from lapforge.streaming import layers, timing
from lapforge.streaming.tables import UPSERTED_BY_STREAMS

log = logging.getLogger(__name__)

EXIT_JOB_FAILED = 1
EXIT_DATA_TEST_FAILED = 3
PREVIEW_ROWS = 5

Command = Callable[..., int | None]

_RAW_STREAMS = {
    "latest-laps": layers.start_latest_laps,
    "race-summary": layers.start_race_summary,
    "load-quality": layers.start_load_quality,
}
_FEED_STREAMS = {
    "leaderboard": timing.start_leaderboard,
    "lap-windows": timing.start_lap_windows,
    "pit-stops": timing.start_pit_stops,
    "running-spells": timing.start_running_spells,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command in (_load, _reload) and (options.year is None) != (
        options.rounds is None
    ):
        parser.error("--year and --rounds go together")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lapforge").setLevel(logging.INFO)
    try:
        with scratch_scope():
            return options.command(_create_warehouse(options), options) or 0
    except Exception:
        log.exception("The job failed. Nothing is half written; it can be run again.")
        return EXIT_JOB_FAILED


def _create_warehouse(options: argparse.Namespace) -> Warehouse | ManagedWarehouse:
    spark = create_session()
    schema_args = (dict(options.schema), options.default_schema, options.prefix)
    if options.command is _deploy:
        location = options.warehouse and qualify_path(spark, options.warehouse)
        return ManagedWarehouse(
            spark, options.catalog, options.format, SchemaNames(*schema_args), location
        )
    return Warehouse(spark, options.warehouse, options.catalog, *schema_args)


def _import_raw(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Import Parquet files that are already in the raw table's string format."""
    load.import_raw_laps(warehouse, options.path)


def _load(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Load scheduled races missing from the raw table, optionally limited to a range of rounds in one season."""
    feed, calendar = _read_feed_and_calendar(warehouse, options)
    if options.year is None:
        appended_df = load.load_new_rounds(warehouse, feed, calendar)
    else:
        first_round, last_round = options.rounds
        report, appended_df = load.load_round_range(
            warehouse, feed, calendar, options.year, first_round, last_round
        )
        report.orderBy("round_number").show(
            len(range(first_round, last_round + 1)), truncate=False
        )
    _preview(appended_df)


def _resume(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Complete partially loaded rounds."""
    load.resume_rounds(warehouse, *_read_feed_and_calendar(warehouse, options)).where(
        "rows_added > 0"
    ).show()


def _load_files(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Load rounds delivered as CSV files."""
    inputs = Inputs(warehouse.spark, options.data)
    _preview(
        load.load_round_files(warehouse, inputs.round_files(), inputs.race_calendar())
    )


def _load_landing(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Load rounds, scheduled or not, from a Parquet landing folder partitioned by year and round_number."""
    _preview(
        load.load_landing(
            warehouse,
            options.folder,
            Inputs(warehouse.spark, options.data).race_calendar(),
        )
    )


def _reload(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Reload existing races from the feed and replace them in every layer, optionally for one season's round range."""
    round_range = None if options.year is None else (options.year, *options.rounds)
    reload_rounds(
        warehouse,
        *_read_feed_and_calendar(warehouse, options),
        round_range,
        options.min_share,
    ).show()


def _deploy(warehouse: ManagedWarehouse, options: argparse.Namespace) -> None:
    """Deploy the raw table and the five derived tables as managed tables in any catalog and format."""
    deploy(
        warehouse,
        options.raw
        and warehouse.spark.read.schema(to_ddl(RAW.layout)).parquet(options.raw),
    )
    describe_deployment(warehouse).show(truncate=False)


def _build(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Update the staging, enriched lap and mart tables."""
    if options.anew:
        build.rebuild(warehouse, options.strict)
    else:
        build.build(warehouse, options.select, options.strict)


def _test(warehouse: Warehouse, options: argparse.Namespace) -> int:
    """Run the data tests on the derived tables."""
    return _get_exit_code(check_warehouse(warehouse, options.seasons))


def _refresh(warehouse: Warehouse, options: argparse.Namespace) -> int:
    """Load, build and test in a single run."""
    return _get_exit_code(
        refresh(
            warehouse, *_read_feed_and_calendar(warehouse, options), options.seasons
        )
    )


def _merge(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Upsert corrections and late-arriving laps into the current laps and refresh their pace mart."""
    corrections.merge_latest_laps(warehouse)
    corrections.refresh_current_pace(warehouse)
    if options.history:
        corrections.rebuild_revision_history(warehouse)


def _report(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Publish audits, analyses or models to the report layer."""
    for name in options.names:
        publish_report(
            warehouse, Inputs(warehouse.spark, options.data), name
        ).read().show(PREVIEW_ROWS)


def _stream(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Start or resume a streaming query over the files in the data folder."""
    inputs = Inputs(warehouse.spark, options.data)
    input_names = (
        ("raw_laps", "raw_laps_next")
        if options.name in ("staging", *_RAW_STREAMS)
        else ("feed_laps",)
    )
    source = inputs.stream(*input_names, files_per_batch=options.files_per_batch)
    if options.name == "staging":
        layers.run_staging(warehouse, source)
    elif options.name == "ingest":
        layers.start_feed_ingest(
            warehouse, source, inputs.race_calendar(), options.every
        ).awaitTermination()
    else:
        (_RAW_STREAMS | _FEED_STREAMS)[options.name](
            warehouse, source, options.every
        ).awaitTermination()


def _compact(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Compact the upserted tables, removing superseded rows to speed up reads."""
    for table in map(
        warehouse.table, (LATEST, CURRENT_RACE_PACE, *UPSERTED_BY_STREAMS)
    ):
        if table.exists():
            log.info("Compacted %s to %d rows.", table.name, table.compact().row_count)


def _read_feed_and_calendar(
    warehouse: Warehouse, options: argparse.Namespace
) -> tuple[DataFrame, DataFrame]:
    inputs = Inputs(warehouse.spark, options.data)
    feed = (
        read_landing(warehouse.spark, options.landing)
        if options.landing
        else inputs.feed_laps()
    )
    return feed, inputs.race_calendar()


def _preview(appended_df: DataFrame) -> None:
    count = appended_df.count()
    print(f"{count} new rows")
    if count:
        appended_df.show(PREVIEW_ROWS)


def _get_exit_code(results: Sequence[CheckResult]) -> int:
    return 0 if all(result.passed for result in results) else EXIT_DATA_TEST_FAILED


def _parse_layer_schema(text: str) -> tuple[str, str]:
    layer, separator, schema = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected LAYER=SCHEMA")
    return layer, schema


def _build_parser() -> argparse.ArgumentParser:
    target, data, landing, seasons, rounds = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    target.add_argument(
        "--catalog", help="catalog to use in place of the session's current one"
    )
    target.add_argument(
        "--schema",
        action="append",
        default=[],
        type=_parse_layer_schema,
        metavar="LAYER=SCHEMA",
        help="another schema for a layer; an empty name means the default schema",
    )
    target.add_argument(
        "--default-schema",
        default="default",
        help="schema of the layers that have none",
    )
    target.add_argument("--prefix", default="", help="put before every schema name")
    data.add_argument(
        "--data", required=True, help="folder with the inputs, each as <name>.parquet"
    )
    landing.add_argument(
        "--landing",
        help="read the feed from this folder of year=/round_number= exports",
    )
    seasons.add_argument(
        "--seasons",
        type=int,
        nargs="+",
        default=SEASONS,
        help="years that the data tests accept",
    )
    rounds.add_argument("--year", type=int, help="the season of --rounds")
    rounds.add_argument(
        "--rounds",
        type=int,
        nargs=2,
        metavar=("FIRST", "LAST"),
        help="both ends included",
    )

    parser = argparse.ArgumentParser(prog="lapforge", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            parents=[target, *parents],
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.add_argument(
            "--warehouse",
            required=command is not _deploy,
            help="folder of the tables, on shared storage",
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("import-raw", _import_raw).add_argument(
        "path", help="a Parquet file or folder"
    )
    add_command("load", _load, data, landing, rounds)
    add_command("resume", _resume, data, landing)
    add_command("load-files", _load_files, data)
    add_command("load-landing", _load_landing, data).add_argument(
        "folder", help="the landing folder"
    )
    add_command("reload", _reload, data, landing, rounds).add_argument(
        "--min-share",
        type=float,
        default=MIN_OFFERED_SHARE,
        help="of a race's stored laps that the feed must offer",
    )
    deploy_parser = add_command("deploy", _deploy)
    deploy_parser.add_argument(
        "--format", help="such as orc or iceberg; by default the catalog's own"
    )
    deploy_parser.add_argument(
        "--raw", help="Parquet rows in the raw table's form to append first"
    )
    build_parser = add_command("build", _build)
    select_choices = [*build.LAYERS, *(model.name for model in MODELS)]
    scope = build_parser.add_mutually_exclusive_group()
    scope.add_argument(
        "--select",
        nargs="+",
        choices=select_choices,
        default=build.LAYERS,
        help="layers or tables",
    )
    scope.add_argument(
        "--anew",
        action="store_true",
        help="drop all five tables and build them from the raw table",
    )
    build_parser.add_argument(
        "--strict",
        action="store_true",
        help="fail on an unreadable number or load time",
    )
    add_command("test", _test, seasons)
    add_command("refresh", _refresh, data, landing, seasons)
    add_command("merge", _merge).add_argument(
        "--history", action="store_true", help="also rebuild the revision history"
    )
    add_command("report", _report, data).add_argument(
        "names", nargs="+", choices=REPORTS, metavar="NAME", help="%(choices)s"
    )
    stream_parser = add_command("stream", _stream, data)
    stream_parser.add_argument(
        "name", choices=["ingest", "staging", *_RAW_STREAMS, *_FEED_STREAMS]
    )
    stream_parser.add_argument(
        "--every",
        help='keep running at this interval, such as "30 seconds"; not for staging',
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, help="limit the size of a batch"
    )
    add_command("compact", _compact)
    return parser
