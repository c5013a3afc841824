"""The jobs as commands. Inputs are CSV if their path ends in .csv, and Parquet otherwise."""

import argparse
import importlib
import logging
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from matchlytics import schemas
from matchlytics.jobs import (
    clean,
    forecast,
    ingest,
    maintain,
    prepare,
    reconcile,
    train,
)
from matchlytics.jobs.refresh import refresh_all
from matchlytics.models.boosting import Boosting
from matchlytics.operators.matches import FIRST_YEAR
from matchlytics.operators.tips import outcome_breakdown
from matchlytics.session import build_session
from matchlytics.sources.csv_files import DEFAULT_POOL, read_brackets, read_input
from matchlytics.sources.editions import superseded_folders
from matchlytics.sources.encodings import UTF_8
from matchlytics.sources.store import Store
from matchlytics.sources.uploads import assign_file_ids_by_name, read_upload_folder
from matchlytics.streaming import forecasts, results
from matchlytics.streaming.feeds import read_feed

# Each streaming job, followed by the layouts of the feeds that it takes.
_STREAMS = {
    "upserts": (results.stream_result_upserts, schemas.RESULT_UPDATES),
    "elo": (results.stream_elo_ratings, schemas.RAW_MATCHES),
    "form": (results.stream_team_form, schemas.RANKED_MATCHES),
    "lateness": (results.stream_late_results, schemas.RAW_MATCHES),
    "scoring": (forecasts.stream_matchup_scoring, schemas.MATCHUPS),
    "monitor": (
        forecasts.stream_forecast_monitor,
        schemas.MATCH_TIPS,
        schemas.RAW_MATCHES,
    ),
}


def _csv_options(args: argparse.Namespace) -> dict[str, str | None]:
    return {"date_format": args.date_format, "encoding": args.encoding}


def _prepare(store: Store, args: argparse.Namespace) -> None:
    """Rate and rank raw results, and write the prepared match file."""
    prepare.prepare_match_file(
        args.results, store, args.first_year, **_csv_options(args)
    )


def _features(store: Store, args: argparse.Namespace) -> None:
    """Build the match and team feature tables."""
    source = args.matches or store.path(prepare.PREPARED_MATCHES)
    prepare.build_feature_tables(source, store, **_csv_options(args))


def _train(store: Store, args: argparse.Namespace) -> None:
    """Fit, evaluate and save the outcome model."""
    settings = Boosting(
        args.rounds, args.depth, args.rate, args.max_rows, args.min_leaf
    )
    train.train_and_evaluate(store, settings)
    store.read(train.TEST_SCORES).show()
    store.read(train.TEST_CLASS_REPORT).orderBy("label").show()


def _forecast(store: Store, args: argparse.Namespace) -> None:
    """Forecast knockout brackets with the saved model, or from a bookmaker's prices."""
    brackets = read_brackets(store.spark, args.brackets)
    if args.prices:
        prices = read_input(store.spark, args.prices, schemas.TIE_ODDS)
        forecast.publish_leaderboard(brackets, prices, store)
    else:
        forecast.publish_forecast(brackets, store)


def _refresh(store: Store, args: argparse.Namespace) -> None:
    """Run prepare, features, train and forecast, skipping what is up to date."""
    refresh_all(
        args.results, args.brackets, store, args.first_year, **_csv_options(args)
    )


def _teams(store: Store, args: argparse.Namespace) -> None:
    """Print the team names that predict accepts."""
    for row in forecast.known_teams(store, args.pool).toLocalIterator():
        print(row.team)


def _predict(store: Store, args: argparse.Namespace) -> None:
    """Print the outcome probabilities of one pairing."""
    answer = forecast.predict_pairing(store, args.pool, args.home, args.away)
    for line in outcome_breakdown(answer).collect():
        if line.status != "ok":
            raise SystemExit(f"Cannot predict this pairing: {line.status}")
        print(f"{line.percent_text:>6}  {line.outcome}")


def _score(store: Store, args: argparse.Namespace) -> None:
    """Answer a table of requested pairings into the store's matchup_answers."""
    matchups = read_input(store.spark, args.matchups, schemas.MATCHUPS)
    store.replace("matchup_answers", forecast.answer_matchups(matchups, store))


def _read_uploads(store: Store, args: argparse.Namespace) -> DataFrame:
    return read_upload_folder(store.spark, args.uploads, args.pool, args.encoding)


def _ingest(store: Store, args: argparse.Namespace) -> None:
    """Check uploaded CSV files line by line, and quarantine the faulty lines."""
    if args.pool is None:
        uploads = read_input(store.spark, args.uploads, schemas.RESULT_FILES)
    else:
        uploads = _read_uploads(store, args)
    ingest.ingest_uploads(uploads, store)


def _build(store: Store, args: argparse.Namespace) -> None:
    """Run ingest, prepare and features over uploaded CSV files."""
    if args.pool is None:
        uploads = read_input(store.spark, args.uploads, schemas.RESULT_FILES)
    else:
        uploads = assign_file_ids_by_name(_read_uploads(store, args))
    print(ingest.build_store(uploads, store, args.date_format, args.first_year))


def _reconcile(store: Store, args: argparse.Namespace) -> None:
    """Account for every line of some results files, and give each file a verdict."""
    verdicts = reconcile.reconcile_files(args.files, store, args.strict, args.encoding)
    verdicts.groupBy("status").count().orderBy("status").show()


def _read_results(store: Store, args: argparse.Namespace) -> DataFrame:
    return prepare.read_with_quarantine(
        args.results,
        schemas.RESULTS,
        store,
        prepare.UNREADABLE_RESULTS,
        **_csv_options(args),
    )[0]


def _clean(store: Store, args: argparse.Namespace) -> None:
    """Apply updates, unify spellings, and publish the results that are fit for rating."""
    updates = args.updates and read_input(
        store.spark, args.updates, schemas.RESULT_UPDATES
    )
    for status, count in clean.publish_clean_history(
        _read_results(store, args), updates, store
    ).items():
        print(f"{count:>12}  {status}")


def _draw(store: Store, args: argparse.Namespace) -> None:
    """Draw a seeded knockout bracket from the final table of every concluded tournament."""
    forecast.lock_brackets(_read_results(store, args), store, args.max_size)


def _superseded(store: Store, args: argparse.Namespace) -> None:
    """Print the folders of a table's old editions, which can be deleted."""
    for folder in superseded_folders(store.spark, store.path(args.table)):
        print(folder)


def _update(store: Store, args: argparse.Namespace) -> None:
    """Load the history or merge updates into it, then bring ratings and form up to date."""
    if args.results:
        maintain.load_history(_read_results(store, args), store)
    if args.updates:
        maintain.merge_updates(
            read_input(store.spark, args.updates, schemas.RESULT_UPDATES), store
        )
    maintain.refresh_ratings(store)
    maintain.refresh_form(store)


def _deliver(store: Store, args: argparse.Namespace) -> None:
    """Rate a numbered delivery of results on top of the saved ratings."""
    delivery = _read_results(store, args)
    maintain.rate_delivery(delivery, store, args.number)


def _stream(store: Store, args: argparse.Namespace) -> None:
    """Run a streaming job over folders in which Parquet files arrive."""
    start, *layouts = _STREAMS[args.job]
    if len(args.feeds) != len(layouts):
        raise SystemExit(f"The {args.job} stream takes {len(layouts)} feed(s).")
    feeds = [
        read_feed(store.spark, path, layout, args.files_per_batch)
        for path, layout in zip(args.feeds, layouts)
    ]
    start(*feeds, store, args.every).awaitTermination()


def _query(store: Store, args: argparse.Namespace) -> None:
    """Run a query from matchlytics.plans and store its result under reports/."""
    report = args.name(store.spark, args.data_dir)
    store.replace(f"reports/{args.name.__name__}", report).show()


def _named_query(name: str) -> Callable[..., DataFrame]:
    module, _, function = name.partition(".")
    try:
        return getattr(importlib.import_module(f"matchlytics.plans.{module}"), function)
    except (ImportError, AttributeError):
        raise argparse.ArgumentTypeError(f"there is no query {name}") from None


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="matchlytics", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    with_dates = _prepare, _features, _refresh, _build, _clean, _draw, _update, _deliver

    def command(run: Callable, *inputs: str) -> Callable:
        """Add a command with its positional inputs; returns the function that adds options."""
        sub = commands.add_parser(
            run.__name__[1:], help=run.__doc__, description=run.__doc__
        )
        sub.set_defaults(run=run)
        for name in inputs:
            sub.add_argument(name)
        sub.add_argument(
            "--store", required=True, help="folder that holds the jobs' outputs"
        )
        sub.add_argument(
            "--database", help="catalog database that also gets the replaced tables"
        )
        if run in with_dates:
            sub.add_argument(
                "--date-format", help="of a CSV of matches, such as dd/MM/yyyy"
            )
        if run in (*with_dates, _ingest, _reconcile):
            sub.add_argument(
                "--encoding", default=UTF_8, help="of match files, such as cp1252"
            )
        return sub.add_argument

    first_year = {
        "type": int,
        "default": FIRST_YEAR,
        "help": "first year kept after rating",
    }
    command(_prepare, "results")("--first-year", **first_year)
    command(_features)(
        "--matches", help="ranked matches (default: the prepared match file)"
    )

    option, defaults = command(_train), Boosting()
    option("--rounds", type=int, default=defaults.rounds)
    option("--depth", type=int, default=defaults.depth)
    option("--rate", type=float, default=defaults.rate)
    option(
        "--max-rows",
        type=int,
        default=defaults.max_rows,
        help="most distinct rows to fit on",
    )
    option(
        "--min-leaf",
        type=int,
        help="least matches in a leaf (default: chosen by validation)",
    )

    command(_forecast, "brackets")(
        "--prices", help="tie odds to use instead of the model"
    )
    command(_refresh, "results", "brackets")("--first-year", **first_year)
    command(_teams)("--pool", type=int, default=DEFAULT_POOL)
    command(_predict, "home", "away")("--pool", type=int, default=DEFAULT_POOL)
    command(_score, "matchups")

    one_pool = {"type": int, "help": "uploads is a folder of this pool's files"}
    command(_ingest, "uploads")("--pool", **one_pool)
    option = command(_build, "uploads")
    option("--pool", **one_pool)
    option("--first-year", **first_year)

    command(_reconcile, "files")(
        "--strict", action="store_true", help="fail on an unclosed quote"
    )
    command(_clean, "results")("--updates", help="new, corrected and withdrawn results")
    command(_draw, "results")(
        "--max-size", type=int, default=16, help="most entrants of a bracket"
    )
    command(_superseded, "table")

    option = command(_update)
    option("--results", help="the history to start from, on the first run")
    option("--updates", help="new, corrected and withdrawn results")

    command(_deliver, "results")("--number", type=int, required=True)

    option = command(_stream)
    option("job", choices=_STREAMS)
    option(
        "feeds",
        nargs="+",
        help="one folder; for monitor, the tips and then the results",
    )
    option(
        "--every",
        help="polling interval such as '1 minute' (default: catch up and stop)",
    )
    option("--files-per-batch", type=int)

    option = command(_query)
    option("name", type=_named_query, help="such as ratings.elo_leaderboard")
    option("data_dir", help="folder with one <table>.parquet per input table")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run one command."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("matchlytics").setLevel(logging.INFO)
    try:
        args.run(Store(build_session(), args.store, args.database), args)
    except (ValueError, FileNotFoundError, FileExistsError, AnalysisException) as error:
        raise SystemExit(f"{type(error).__name__}: {error}") from error
