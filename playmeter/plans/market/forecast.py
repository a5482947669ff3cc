"""Forecast each title's next-day player count from its player and viewer history.

A single linear model for all titles predicts the day-over-day change in log players. Features are
deviations from each title's own baseline, so large and small titles contribute on the same scale.
"""

import logging
import uuid
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmeter.outcome import Outcome
from playmeter.plans.ingestion.readings import MAX_COUNT
from playmeter.plans.market.audience import calendar_window, lead_by_days
from playmeter.plans.warehouse.daily import aggregate_title_days
from playmeter.sources.files import materialize
from playmeter.sources.lake import Lake
from playmeter.sources.tables import PLAYER_EVENTS, VIEWER_EVENTS, TableSpec

log = logging.getLogger(__name__)

FORECASTS = TableSpec(
    "player_forecasts",
    "steam_appid bigint, day date, actual decimal(12,2), previous decimal(12,2), predicted double",
)
OUTLOOK = TableSpec(
    "player_outlook",
    "steam_appid bigint, day date, previous decimal(12,2), predicted double",
    dated_by="day",
)

LEVEL_DAYS = 28
RIDGE_PENALTY = 1e-3


def build_examples(players: DataFrame, viewers: DataFrame) -> DataFrame:
    """Build an example for the ``day`` after each title-day with player data, with prior-day features in ``known``.

    ``actual`` and the label ``change`` (in log players) are null if the target day has no readings so far.
    """
    return (
        aggregate_title_days(players, viewers)
        .withColumns(
            {
                "players": _clipped_log1p("avg_player_count"),
                "viewers": _clipped_log1p("avg_viewer_count"),
            }
        )
        .withColumns(
            {
                "actual": lead_by_days("avg_player_count", 1),
                "known": _next_day_features(),
            }
        )
        .withColumnRenamed("avg_player_count", "previous")
        .filter("previous IS NOT NULL")
        .select(
            "steam_appid",
            F.date_add("day", 1).alias("day"),
            "actual",
            "previous",
            "known",
        )
        .withColumn("change", _clipped_log1p("actual") - _clipped_log1p("previous"))
    )


def train_model(training_examples: DataFrame) -> LinearRegressionModel:
    """Fit a ridge regression with the normal equation solver, which needs only one pass over the data."""
    return LinearRegression(
        labelCol="change", solver="normal", regParam=RIDGE_PENALTY
    ).fit(_with_feature_vector(training_examples))


def predict(model: LinearRegressionModel | None, examples: DataFrame) -> DataFrame:
    """Return the ``predicted`` player count for each example. Without a model, predict no change."""
    scored = (
        model.transform(_with_feature_vector(examples))
        if model
        else examples.withColumn("prediction", F.lit(0.0))
    )
    unclipped = F.expm1(_clipped_log1p("previous") + F.col("prediction"))
    predicted = F.least(F.greatest(unclipped, F.lit(0)), F.lit(MAX_COUNT))
    return scored.select(
        "steam_appid", "day", "actual", "previous", predicted.alias("predicted")
    )


def forecast_players(
    lake: Lake, first_day: date, model_dir: str | None = None
) -> Outcome:
    """Train on the days before ``first_day``, save and reload the model, and backtest it on the remaining days.

    The metrics report the RMSE, in log players, of the model and of a no-change baseline.
    ``model_dir`` must not exist yet; it defaults to a new directory under ``models``.
    """
    examples = _load_examples(lake).filter("actual IS NOT NULL")
    model = _train_and_save_model(lake, examples, first_day, model_dir)
    write_result = lake.table(FORECASTS).replace(
        predict(model, examples.filter(F.col("day") >= first_day)),
        model_error=_error("predicted"),
        baseline_error=_error("previous"),
    )
    log.info(
        "forecast error %(model_error)s, against %(baseline_error)s for no change",
        write_result.metrics,
    )
    return Outcome(write_result.read(), write_result.metrics)


def forecast_day(lake: Lake, day: date, model_dir: str | None = None) -> Outcome:
    """Train on all earlier days and forecast ``day`` for every title with player data on the previous day."""
    examples = _load_examples(lake)
    model = _train_and_save_model(lake, examples, day, model_dir)
    write_result = lake.table(OUTLOOK).replace(
        predict(model, examples.filter(F.col("day") == day)).drop("actual"), [day]
    )
    return Outcome(write_result.read(), write_result.metrics)


def _load_examples(lake: Lake) -> DataFrame:
    return materialize(
        build_examples(lake.read(PLAYER_EVENTS), lake.table(VIEWER_EVENTS).read())
    )


def _train_and_save_model(
    lake: Lake, examples: DataFrame, cutoff_day: date, model_dir: str | None
) -> LinearRegressionModel | None:
    """Train, save and reload a model. Return ``None`` if no training example has a non-zero label."""
    training_examples = examples.filter(
        F.isnotnull("actual") & (F.col("day") < cutoff_day)
    )
    if training_examples.filter("change != 0").isEmpty():
        return None
    output_dir = model_dir or f"{lake.root}/models/player_forecast/{uuid.uuid4().hex}"
    train_model(training_examples).save(output_dir)
    return LinearRegressionModel.load(output_dir)


def _next_day_features() -> Column:
    """Build the feature array for predicting the next day. Null deviations are imputed as zero."""
    log_players = F.col("players")
    log_viewers = F.col("viewers")
    baseline_window = calendar_window(1 - LEVEL_DAYS, 0)
    player_baseline = F.avg(log_players).over(baseline_window)
    deviations = [
        log_players - player_baseline,
        log_players - lead_by_days("players", -1),
        lead_by_days("players", -6) - player_baseline,
        log_viewers - F.avg(log_viewers).over(baseline_window),
        log_viewers - lead_by_days("viewers", -1),
    ]
    weekday_dummies = [
        (F.weekday("day") == weekday).cast("double") for weekday in range(1, 7)
    ]
    return F.array(*map(F.zeroifnull, deviations), *weekday_dummies)


def _with_feature_vector(examples: DataFrame) -> DataFrame:
    return examples.withColumn("features", array_to_vector(F.col("known")))


def _clipped_log1p(column: str) -> Column:
    count = F.col(column)
    return F.log1p(F.when(count < 0, 0).otherwise(count))


def _error(prediction_col: str) -> Column:
    return F.sqrt(
        F.avg((_clipped_log1p(prediction_col) - _clipped_log1p("actual")) ** 2)
    )
