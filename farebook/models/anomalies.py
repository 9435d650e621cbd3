"""Trip anomaly scoring against route baselines, to detect faulty or tampered meters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebook.functions.numbers import finite_or_null, row_hash
from farebook.functions.trips import duration_seconds, has_route
from farebook.operators.joins import join_summary
from farebook.operators.running import exact_quantiles
from farebook.operators.zones import with_zone
from farebook.schema import DESTINATION, MONTH, ORIGIN, ROUTE, TOTAL, TRIP_KEY

SIGNALS = ("distance", "duration", "fare", "speed", "fare_per_mile", "extras")

# Signals are log-scaled; their quartiles are computed on bins about 2% wide.
_STEPS_PER_UNIT = 50

# Interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349

# Variance can be zero, e.g. for flat fares. This floor limits an 8% difference to a z-score of 1.
_MIN_STDDEV = 0.08

# Trip count at which a route's statistics get the same weight as its area baseline.
_PRIOR_TRIPS = 10

# The z-score assigned to a signal that can't be computed because an input is missing.
_MISSING_SIGNAL_PENALTY = 3.0


def score_anomalies(trips: DataFrame, zones: DataFrame, clip: float = 4) -> DataFrame:
    """Return every trip with its ``anomaly_score`` and top contributor, ``main_signal``.

    Each of :data:`SIGNALS` is converted to a z-score against the route baseline. The anomaly score
    is their root mean square: about 1 for a typical trip, and above 4 for one worth auditing. A
    refund gets the same score as the charge it reverses.

    A baseline starts from the median and quartiles of the area (the borough pair) and approaches
    the route's clipped mean as its trip count grows. This is robust to outliers and covers rare
    routes. Trips are not shuffled as long as the baselines are small enough to broadcast.

    ``clip`` caps values at that many standard deviations from the area median when computing route
    baselines; pass infinity for unclipped means. The scores themselves are never clipped.
    """
    with_boroughs = with_zone(trips, zones, ORIGIN, from_borough="borough")
    with_boroughs = with_zone(with_boroughs, zones, DESTINATION, to_borough="borough")
    area = row_hash(["from_borough", "to_borough"])
    with_signals = with_boroughs.withColumns({"area": area, **_build_signals()})

    with_area = join_summary(
        with_signals, _compute_area_baselines(with_signals), ["area"], "left"
    )
    with_route = join_summary(
        with_area, _compute_route_baselines(with_area, clip), ROUTE, "left"
    )
    z_scores = {}
    for name in SIGNALS:
        centre = F.coalesce(f"route_{name}_centre", f"{name}_centre")
        spread = F.coalesce(f"route_{name}_spread", f"{name}_spread")
        z_scores[name] = F.coalesce(
            F.abs(F.col(name) - centre) / spread, F.lit(_MISSING_SIGNAL_PENALTY)
        )
    mean_square = sum(F.col(name) * F.col(name) for name in SIGNALS) / len(SIGNALS)
    max_z_score = F.greatest(*SIGNALS)
    main_signal = F.coalesce(
        *[F.when(F.col(name) == max_z_score, name) for name in SIGNALS]
    )
    return with_route.withColumns(z_scores).select(
        MONTH,
        *TRIP_KEY,
        "trip_distance",
        "fare_amount",
        TOTAL,
        F.sqrt(mean_square).alias("anomaly_score"),
        main_signal.alias("main_signal"),
    )


def _build_signals() -> dict[str, Column]:
    def clamped_log(value: Column, min_value: float) -> Column:
        return F.log(F.when(value < min_value, min_value).otherwise(value))

    miles = clamped_log(finite_or_null("trip_distance"), 0.01)
    seconds = clamped_log(duration_seconds(), 1)
    fare = clamped_log(F.abs(finite_or_null("fare_amount")), 0.01)
    total = clamped_log(F.abs(finite_or_null(TOTAL)), 0.01)
    return dict(
        zip(
            SIGNALS, (miles, seconds, fare, miles - seconds, fare - miles, total - fare)
        )
    )


def _compute_area_baselines(with_signals: DataFrame) -> DataFrame:
    values = with_signals.unpivot("area", list(SIGNALS), "signal", "reading").dropna(
        subset="reading"
    )
    bin_index = F.rint(F.col("reading") * _STEPS_PER_UNIT).cast("bigint")
    quartiles = {"q1": (1, 4), "q2": (1, 2), "q3": (3, 4)}
    spread = (F.col("q3") - F.col("q1")) / (_STEPS_PER_UNIT * _IQR_PER_STDDEV)
    return (
        exact_quantiles(
            values, ["area", "signal"], bin_index, quartiles, few_values=True
        )
        .groupBy("area")
        .pivot("signal", list(SIGNALS))
        .agg(
            F.max(F.col("q2") / _STEPS_PER_UNIT).alias("centre"),
            F.max(F.greatest(spread, F.lit(_MIN_STDDEV))).alias("spread"),
        )
    )


def _compute_route_baselines(with_area: DataFrame, clip: float) -> DataFrame:
    agg_exprs = []
    for name in SIGNALS:
        centre = F.col(f"{name}_centre")
        spread = F.col(f"{name}_spread")
        residual = F.col(name) - centre
        clipped = F.signum(residual) * F.least(F.abs(residual), clip * spread)
        weight = F.count(residual) + _PRIOR_TRIPS
        shift = F.sum(clipped) / weight
        sum_squares = F.sum(clipped * clipped) + _PRIOR_TRIPS * F.max(spread * spread)
        route_spread = F.sqrt(sum_squares / weight - shift * shift)
        clamped_spread = F.when(route_spread < _MIN_STDDEV, _MIN_STDDEV).otherwise(
            route_spread
        )
        agg_exprs.append((F.max(centre) + shift).alias(f"route_{name}_centre"))
        agg_exprs.append(clamped_spread.alias(f"route_{name}_spread"))
    return with_area.filter(has_route()).groupBy(*ROUTE).agg(*agg_exprs)
