"""Rebuild all outputs from a results history, skipping stages that are already up to date."""

import hashlib
import logging
from collections.abc import Callable
from typing import NamedTuple

from matchlytics.jobs import forecast, prepare, train
from matchlytics.models.boosting import Boosting
from matchlytics.operators.matches import FIRST_YEAR
from matchlytics.sources import folders
from matchlytics.sources.csv_files import read_brackets
from matchlytics.sources.encodings import UTF_8
from matchlytics.sources.store import Store

log = logging.getLogger(__name__)


class _Stage(NamedTuple):
    name: str
    run: Callable[[], object]
    outputs: list[str]
    inputs: tuple = ()


def refresh_all(
    results_path: str,
    brackets_path: str,
    store: Store,
    first_year: int = FIRST_YEAR,
    settings: Boosting = Boosting(),
    date_format: str | None = None,
    encoding: str = UTF_8,
) -> list[str]:
    """Prepare, build features, train and forecast, and return the names of the stages that ran.

    A completed stage marks its outputs with a digest of its own and all upstream inputs and
    settings. A stage is skipped if every output has the current marker, so an interrupted run can
    resume. Partially written or stale outputs lack that marker and are rebuilt.
    """
    spark = store.spark
    options = (first_year, date_format, encoding)
    brackets = read_brackets(spark, brackets_path)
    stages = [
        _Stage(
            "prepare",
            lambda: prepare.prepare_match_file(results_path, store, *options),
            [prepare.PREPARED_MATCHES, prepare.UNUSABLE_RESULTS],
            (folders.fingerprint(spark, results_path), *options),
        ),
        _Stage(
            "features",
            lambda: prepare.build_feature_tables(
                store.path(prepare.PREPARED_MATCHES), store
            ),
            [prepare.MATCHES, prepare.TEAM_FEATURES, prepare.LATEST_FORM],
        ),
        _Stage(
            "train",
            lambda: train.train_and_evaluate(store, settings),
            [
                train.MODEL,
                train.PREDICTIONS,
                train.TEST_SCORES,
                train.TEST_CLASS_REPORT,
            ],
            (settings,),
        ),
        _Stage(
            "forecast",
            lambda: forecast.publish_forecast(brackets, store),
            [forecast.FORECAST, forecast.FORECAST_CSV, forecast.QUARANTINED_BRACKETS],
            (folders.fingerprint(spark, brackets_path),),
        ),
    ]
    digest, executed_stages = hashlib.sha256(), []
    for stage in stages:
        digest.update(repr(stage.inputs).encode())
        marker = f"_BUILT_FROM_{digest.hexdigest()}"
        if all(
            folders.has_marker(spark, store.location(name), marker)
            for name in stage.outputs
        ):
            log.info("Stage %s is up to date", stage.name)
            continue
        stage.run()
        for name in stage.outputs:
            folders.mark(spark, store.location(name), marker)
        executed_stages.append(stage.name)
    return executed_stages
