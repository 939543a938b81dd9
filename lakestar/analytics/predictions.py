"""Trip duration and tipping models, trained on earlier trips and scored on later ones.

Both are generalized linear models with one coefficient per categorical level (e.g. a location, hour or vendor) and a
quadratic in log distance. Similar training trips are pre-aggregated into weighted rows, so the potentially multi-pass
fit runs on data whose size depends on the number of zones rather than trips. Every level seen in training gets a
coefficient; unseen levels are treated as average (zero effect).
"""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    exp,
    explode,
    hour,
    lit,
    log,
    when,
)

from lakestar.functions.numbers import clamp, log_scale_bucket
from lakestar.functions.times import is_weekend
from lakestar.operators.lookup import broadcast_if_small, look_up
from lakestar.plans import views
from lakestar.sources.scratch import materialize_with_metrics
from lakestar.specs import PAYMENT_TYPES, PICKUP, TRIP_KEY

FIRST_SCORED_DAY = date(2025, 11, 1)

# Ridge (L2) penalties in units of trips. Coefficients of levels with few trips are shrunk towards zero.
DURATION_PENALTY = 10.0
TIP_PENALTY = 2.0

MIN_PROBABILITY = 1e-4

# Fallback predictions for an empty training set.
DEFAULT_MINUTES_PER_MILE = 5.0
DEFAULT_TIP_PROBABILITY = 0.5


def predict_durations(
    trips: DataFrame, split_date: date = FIRST_SCORED_DAY
) -> DataFrame:
    """Return actual and predicted durations in minutes for plausible trips on or after ``split_date``.

    The model fits log duration because traffic effects are multiplicative. It therefore predicts the median, which
    minimizes absolute error.
    """
    categorical_features = {
        "hour": hour(PICKUP) + when(is_weekend(PICKUP), 24).otherwise(0),
        "from": col("pu_location_id"),
        "to": col("do_location_id"),
        "rate": col("rate_code_id"),
    }
    labelled = views.filter_plausible_trips(trips).withColumn(
        "label", log("trip_duration")
    )
    scored = _train_and_score(
        labelled, categorical_features, "gaussian", DURATION_PENALTY, split_date
    )
    fallback_minutes = col("trip_distance") * DEFAULT_MINUTES_PER_MILE
    minutes = clamp(
        coalesce(exp("prediction"), fallback_minutes), *views.PLAUSIBLE_MINUTES
    )
    return scored.select(*TRIP_KEY, "trip_duration", minutes.alias("predicted_minutes"))


def predict_tipping(trips: DataFrame, split_date: date = FIRST_SCORED_DAY) -> DataFrame:
    """Return the actual outcome and predicted tip probability for each card trip on or after ``split_date``."""
    categorical_features = {
        "hour": hour(PICKUP),
        "from": col("pu_location_id"),
        "vendor": col("vendor_id"),
        "rate": col("rate_code_id"),
        "congested": col("congestion_surcharge") > 0,
        "central": col("cbd_congestion_fee") > 0,
    }
    card_trips = views.filter_finite_trips(trips).filter(
        col("payment_type") == PAYMENT_TYPES["card"]
    )
    tipped = col("tip_amount") > 0
    labelled = card_trips.withColumn("label", tipped.cast("double"))
    scored = _train_and_score(
        labelled, categorical_features, "binomial", TIP_PENALTY, split_date
    )
    probability = clamp(
        coalesce("prediction", lit(DEFAULT_TIP_PROBABILITY)),
        MIN_PROBABILITY,
        1 - MIN_PROBABILITY,
    )
    return scored.select(
        *TRIP_KEY, tipped.alias("tipped"), probability.alias("tip_probability")
    )


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict trip durations from pickup time, locations and distance, and return them with the actual durations."""
    return predict_durations(views.trips(spark, data_dir))


def tip_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that a card payer tips, and return it with the actual outcome."""
    return predict_tipping(views.trips(spark, data_dir))


def _train_and_score(
    labelled: DataFrame,
    categorical_features: dict[str, Column],
    family: str,
    penalty: float,
    split_date: date,
) -> DataFrame:
    log_miles = log(clamp(col("trip_distance"), 0.1, views.PLAUSIBLE_MILES))
    distance_features = {
        "log_miles": log_miles,
        "log_miles_squared": log_miles * log_miles,
    }
    features_df = labelled.withColumns({**categorical_features, **distance_features})
    # Logistic regression requires all trips in an aggregated row to have the same label.
    outcome = (col("label") if family == "binomial" else lit(0.0)).alias("outcome")
    # Round so that floating-point summation error is not mistaken for variance in a constant column.
    means = (
        F.round(avg(name), 9).alias(name) for name in ("label", *distance_features)
    )
    train_df, metrics = materialize_with_metrics(
        features_df.filter(col(PICKUP) < split_date)
        .groupBy(
            *categorical_features,
            log_scale_bucket("trip_distance", 2).alias("band"),
            outcome,
        )
        .agg(count("*").alias("trips"), *means),
        trips=F.sum("trips"),
    )
    level_tokens = {
        name: concat_ws("=", lit(name), name) for name in categorical_features
    }
    test_df = features_df.filter(col(PICKUP) >= split_date).withColumns(level_tokens)
    if not metrics["trips"]:
        return test_df.withColumn("prediction", lit(None).cast("double"))

    train_df = train_df.withColumn("levels", array(*level_tokens.values()))
    baseline, effects = _fit_glm(
        train_df, list(distance_features), family, penalty / metrics["trips"]
    )
    for name in categorical_features:
        test_df = look_up(test_df, effects, name, "level", {"effect": f"{name}_effect"})
    raw_score = sum(
        (coalesce(f"{name}_effect", lit(0.0)) for name in categorical_features),
        baseline,
    )
    return test_df.withColumn(
        "prediction", 1 / (1 + exp(-raw_score)) if family == "binomial" else raw_score
    )


def _fit_glm(
    train_df: DataFrame, distance_cols: list[str], family: str, penalty: float
) -> tuple[Column, DataFrame]:
    """Fit the GLM and return the intercept plus distance terms, and a lookup table of ``effect`` by ``level``."""
    ridge_params = {"weightCol": "trips", "regParam": penalty}
    logistic = LogisticRegression(
        family="binomial", standardization=False, tol=1e-4, **ridge_params
    )
    level_count = train_df.select(explode("levels")).distinct().count()
    stages = [
        CountVectorizer(
            inputCol="levels", outputCol="indicators", vocabSize=level_count
        ),
        VectorAssembler(inputCols=[*distance_cols, "indicators"], outputCol="features"),
        logistic if family == "binomial" else LinearRegression(**ridge_params),
    ]
    vectorizer, _, model = Pipeline(stages=stages).fit(train_df).stages
    weights = model.coefficients.toArray()
    baseline = sum(
        (col(name) * float(weight) for name, weight in zip(distance_cols, weights)),
        lit(model.intercept),
    )
    effects = list(zip(vectorizer.vocabulary, weights[len(distance_cols) :].tolist()))
    return baseline, broadcast_if_small(
        train_df.sparkSession.createDataFrame(effects, "level string, effect double")
    )
