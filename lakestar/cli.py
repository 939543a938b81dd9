"""Build and maintain a taxi trip data lake and run jobs on it. Exits with a non-zero status on failure."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from lakestar.catalog import AREAS, JOBS, LIVE_TABLES
from lakestar.plans import bronze, gold, refresh, silver
from lakestar.plans.corrections import apply_corrections_to_lake
from lakestar.plans.incremental import load_trip_file, roll_back_trip_file
from lakestar.plans.lake import Lake
from lakestar.plans.repair import apply_releases
from lakestar.plans.upkeep import roll_back_month
from lakestar.quality.integrity import assert_star_integrity
from lakestar.session import build_session
from lakestar.sources.deliveries import read_delivery
from lakestar.sources.exports import export
from lakestar.sources.files import READ_OPTIONS, read_raw
from lakestar.streaming.feed import start_feed

# Maps each ``refresh --only`` target to its function and required input path arguments.
REFRESH_TARGETS = {
    "all": (refresh.run_all, ("trips", "locations")),
    "trips": (refresh.run_trips, ("trips",)),
    "locations": (refresh.run_locations, ("locations",)),
    "from_bronze": (refresh.run_from_bronze, ()),
    "gold": (refresh.run_gold, ()),
    "bronze_trips": (bronze.load_bronze_trips, ("trips",)),
    "bronze_locations": (bronze.load_bronze_locations, ("locations",)),
    "silver_trips": (silver.build_silver_trips, ()),
    "silver_locations": (silver.build_silver_locations, ()),
    "dim_location": (gold.build_dim_location, ()),
    "fact_trip": (gold.build_fact_trip, ()),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command."""
    args = _build_parser().parse_args(argv)
    args.action(args)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="lakestar", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, action: Callable[[Namespace], None], needs_lake: bool = True
    ) -> Callable[..., object]:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        if needs_lake:
            subparser.add_argument(
                "--lake", required=True, help="base folder of the tables"
            )
            subparser.add_argument(
                "--layer-format", help="keep the tables as plain folders in this format"
            )
        return subparser.add_argument

    add_argument = add_command("refresh", _refresh)
    add_argument("--trips", help="raw trip files")
    add_argument(
        "--format",
        choices=READ_OPTIONS,
        default="parquet",
        help="format of the trip files",
    )
    add_argument("--locations", help="zone lookup, as CSV")
    add_argument(
        "--only", choices=REFRESH_TARGETS, default="all", help="run one flow or stage"
    )
    add_argument(
        "--run-id", help="name of the run; give it again to resume after a stop"
    )
    add_argument(
        "--by-date", action="store_true", help="partition the trip tables by trip date"
    )

    add_argument = add_command("load", _load)
    add_argument(
        "--trips",
        required=True,
        help="the new trip file; a path that was loaded before is skipped",
    )
    add_argument(
        "--format",
        choices=READ_OPTIONS,
        default="parquet",
        help="format of the trip file",
    )
    add_argument(
        "--optional",
        nargs="*",
        default=[],
        help="columns that the file's older layout lacks",
    )

    add_argument = add_command("withdraw", _withdraw)
    add_argument("--trips", help="the path under which the file was loaded")
    add_argument(
        "--month",
        type=date.fromisoformat,
        help="the file_month of its rows, in place of the path",
    )

    add_argument = add_command("release", _release)
    add_argument(
        "--locations", required=True, help="the new edition of the zone lookup, as CSV"
    )
    add_argument(
        "--date",
        required=True,
        type=date.fromisoformat,
        help="the day from which it holds",
    )

    add_argument = add_command("correct", _correct)
    add_argument(
        "--corrections", required=True, help="corrected trip records, as Parquet"
    )

    add_argument = add_command("follow", _follow)
    add_argument(
        "--inbox", required=True, help="folder in which the feed's Parquet files arrive"
    )
    add_argument(
        "--tables",
        nargs="*",
        choices=LIVE_TABLES,
        default=[],
        help="tables to keep current",
    )
    add_argument(
        "--interval",
        help="such as '5 minutes'; without it the stream ends once it has caught up",
    )

    add_command("fold", _fold)
    add_command("check", _check)

    add_argument = add_command("export", _export)
    add_argument("table", help="path below the base folder, such as gold/fact_trip")
    add_argument("--output", required=True, help="a new folder, or a Delta table")
    add_argument(
        "--format",
        default="parquet",
        help="any format that this Spark installation can write",
    )
    add_argument("--evolve", action="store_true", help="let a Delta table gain columns")

    add_argument = add_command("retired", _retired)
    add_argument("table", help="path below the base folder, such as gold/fact_trip")

    add_argument = add_command("run", _run, needs_lake=False)
    add_argument("job", choices=JOBS, metavar="job")
    add_argument(
        "--data", required=True, help="a lake, or a folder with the raw input tables"
    )
    add_argument(
        "--output",
        help="new folder for the result; without it the first rows are shown",
    )
    add_argument(
        "--format",
        default="parquet",
        help="any format that this Spark installation can write",
    )

    add_command("jobs", _list_jobs, needs_lake=False)
    return parser


def _refresh(args: Namespace) -> None:
    """Rebuild the bronze, silver and gold tables."""
    run_target, inputs = REFRESH_TARGETS[args.only]
    paths = [getattr(args, name) for name in inputs]
    if None in paths:
        raise SystemExit(
            f"refreshing {args.only} needs {' and '.join(f'--{name}' for name in inputs)}"
        )
    trip_options = {"file_format": args.format} if "trips" in inputs else {}
    run_target(_open_lake(args, args.by_date), *paths, args.run_id, **trip_options)


def _load(args: Namespace) -> None:
    """Merge a new trip file or a backfill into a lake. An empty lake is initialized with date partitioning."""
    lake = _open_lake(args, by_date=not _open_lake(args).bronze_trips.exists())
    raw_df = read_delivery(lake.spark, args.trips, args.format)
    load_trip_file(lake, args.trips, raw_df, args.optional)


def _withdraw(args: Namespace) -> None:
    """Roll back a previously loaded trip file."""
    if bool(args.trips) == bool(args.month):
        raise SystemExit("withdrawing needs either --trips or --month")
    if args.month:
        roll_back_month(_open_lake(args), args.month)
    else:
        roll_back_trip_file(_open_lake(args), args.trips)


def _release(args: Namespace) -> None:
    """Merge a new zone lookup release into the dimension and backfill missing location keys in the fact table."""
    lake = _open_lake(args)
    apply_releases(
        lake, [(bronze.read_lookup_csv(lake.spark, args.locations), args.date)]
    )


def _fold(args: Namespace) -> None:
    """Compact the patches from past merges into silver trips and the fact table to speed up reads."""
    lake = _open_lake(args)
    lake.require_mergeable()
    lake.silver_trips.fold()
    lake.fact_trip.fold()


def _correct(args: Namespace) -> None:
    """Merge vendor corrections into silver trips and the fact table."""
    lake = _open_lake(args)
    apply_corrections_to_lake(
        lake, read_raw(lake.spark, args.corrections, "parquet"), args.corrections
    )


def _follow(args: Namespace) -> None:
    """Stream the live feed into bronze and keep the selected tables up to date."""
    tables = [LIVE_TABLES[name] for name in args.tables]
    start_feed(_open_lake(args), args.inbox, tables, args.interval).awaitTermination()


def _check(args: Namespace) -> None:
    """Fail unless the stored star schema passes its integrity checks and reconciles with silver."""
    assert_star_integrity(_open_lake(args))


def _export(args: Namespace) -> None:
    """Export the current snapshot of a table for downstream systems."""
    export(
        _open_lake(args).stored_table(args.table).read(),
        args.output,
        args.format,
        args.evolve,
    )


def _retired(args: Namespace) -> None:
    """List the folders of a table that its current version does not reference."""
    for folder in _open_lake(args).stored_table(args.table).retired_folders():
        print(folder)


def _run(args: Namespace) -> None:
    """Run one job."""
    result_df = JOBS[args.job](build_session(), args.data)
    if args.output:
        export(result_df, args.output, args.format)
    else:
        result_df.show()


def _list_jobs(_: Namespace) -> None:
    """List the jobs."""
    for area, jobs in AREAS.items():
        print(area)
        for job in jobs:
            print(f"  {job.__name__:<31}{job.__doc__.splitlines()[0]}")


def _open_lake(args: Namespace, by_date: bool = False) -> Lake:
    return Lake(build_session(), args.lake, by_date, args.layer_format)
