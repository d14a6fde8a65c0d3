"""Time series operations on patient measurements."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    lead,
    least,
    struct,
    to_date,
    unix_micros,
)

from chartlake.functions.clinical import LABORATORY, RECENT_DAYS, VITAL_SIGNS
from chartlake.operators.epidemiology import first_onsets
from chartlake.operators.running import (
    RunningAggregate,
    with_sliced_running_aggregates,
    split_hot_groups,
    with_running_aggregates,
)
from chartlake.operators.selections import numeric_observations
from chartlake.operators.versions import max_row_per_group, latest_observations

SERIES_KEYS = ("patient_id", "code", "value_unit")
VISIT_GAP_HOURS = 6

_MICROS_PER_HOUR = 3600 * 10**6
_MAX_SLIDING_SERIES_ROWS = 250
_VISIT_COUNT_COLUMNS = ("row_count", "vital_count", "lab_count")


def current_readings(observations: DataFrame, *categories: str) -> DataFrame:
    """Return the latest observation versions that have a code, a timestamp and a finite `value`."""
    return (
        numeric_observations(latest_observations(observations, *categories))
        .filter("code IS NOT NULL AND effective_date IS NOT NULL")
        .selectExpr(
            "observation_id", *SERIES_KEYS, "effective_date", "value_quantity AS value"
        )
    )


def delta_checks(observations: DataFrame) -> DataFrame:
    """Compare each lab result with the previous result for the same patient, test and unit."""
    order_by = ["effective_date", "observation_id"]
    return with_running_aggregates(
        current_readings(observations, LABORATORY),
        SERIES_KEYS,
        order_by,
        previous=RunningAggregate("max", struct(*order_by, "value")),
    ).selectExpr(
        "observation_id",
        "patient_id",
        "code",
        "value",
        "previous.observation_id AS previous_id",
        "previous.value AS previous_value",
        "value - previous.value AS value_change",
        "try_divide(100 * value_change, abs(previous.value)) AS change_pct",
        f"(unix_micros(effective_date) - unix_micros(previous.effective_date)) / {_MICROS_PER_HOUR}"
        " AS hours_since",
    )


def rolling_vitals(observations: DataFrame, days: int = RECENT_DAYS) -> DataFrame:
    """Compute the rolling count, mean and max of each vital sign series over the trailing `days`."""
    window_micros = days * 24 * _MICROS_PER_HOUR
    readings = current_readings(observations, VITAL_SIGNS)
    # Spark recomputes a sliding frame for every row, which is too expensive for long series.
    short_series, long_series = split_hot_groups(
        readings, SERIES_KEYS, at_most=_MAX_SLIDING_SERIES_ROWS
    )
    window = Window.partitionBy(*SERIES_KEYS).orderBy(unix_micros("effective_date"))
    aggregates = {"window_count": count, "window_mean": avg, "window_max": F.max}
    result = short_series.withColumns(
        {
            name: agg("value").over(window.rangeBetween(-window_micros, 0))
            for name, agg in aggregates.items()
        }
    ).drop("value")
    return (
        result
        if long_series is None
        else result.unionByName(_rolling_by_periods(long_series, window_micros))
    )


def _rolling_by_periods(readings: DataFrame, window_micros: int) -> DataFrame:
    """Compute the `rolling_vitals` aggregates in linear time, for series of any length.

    Time is split into periods of the window length (van Herk, 1992). Each window is then a prefix
    of one period plus the suffix of the previous period from the same offset, and both are running
    aggregates. Each reading expands to three rows at its offset: a value in its own period
    (role 0), a query row (role 1) and a value carried into the next period (role 2).
    """
    expanded = readings.selectExpr(
        "*",
        f"pmod(unix_micros(effective_date), {window_micros}) AS position",
        "unix_micros(effective_date) - position AS start",
    ).selectExpr(
        "observation_id",
        *SERIES_KEYS,
        "position",
        f"""stack(3,
            start, 0, value, NULL,
            start, 1, NULL, NULL,
            start + {window_micros}, 2, NULL, value) AS (period, role, own, carried)""",
    )
    aggregates = {}
    for column, side in (("own", "before"), ("carried", "after")):
        aggregates[f"{column}_count"] = RunningAggregate(
            "sum", expr(f"int({column} IS NOT NULL)"), side
        )
        aggregates[f"{column}_sum"] = RunningAggregate("sum", column, side)
        aggregates[f"{column}_max"] = RunningAggregate("max", column, side)
    order_by = ["position", "role", "observation_id"]
    return (
        with_sliced_running_aggregates(
            expanded, [*SERIES_KEYS, "period"], order_by, aggregates
        )
        .filter("role = 1")
        .selectExpr(
            "observation_id",
            *SERIES_KEYS,
            "timestamp_micros(period + position) AS effective_date",
            "own_count + coalesce(carried_count, 0) AS window_count",
            "(own_sum + coalesce(carried_sum, 0)) / window_count AS window_mean",
            "greatest(own_max, carried_max) AS window_max",
        )
    )


def measurement_trends(observations: DataFrame) -> DataFrame:
    """Compute the least-squares slope per year for each series spanning at least two UTC days."""
    return (
        current_readings(observations, VITAL_SIGNS, LABORATORY)
        .withColumn("day", to_date("effective_date"))
        .groupBy(*SERIES_KEYS)
        .agg(
            expr("count(*) AS reading_count"),
            expr("min(day) AS first_day"),
            expr("max(day) AS last_day"),
            expr("avg(value) AS mean_value"),
            expr("365 * regr_slope(value, unix_date(day)) AS slope_per_year"),
        )
        .filter("first_day < last_day")
    )


def labs_before_onset(
    conditions: DataFrame, observations: DataFrame, days: int = RECENT_DAYS
) -> DataFrame:
    """As-of join each first diagnosis to the latest result per lab test in the preceding `days`.

    Each day's last result is valid from the next day until it is superseded or expires. These
    intervals never overlap, so an onset matches at most one per test and no ranking is needed.
    Including the period in the join key avoids comparing a patient's entire lab history with
    every onset.
    """
    lab_results = (
        numeric_observations(observations, LABORATORY)
        .filter("code IS NOT NULL AND effective_date IS NOT NULL")
        .selectExpr(
            "*", "code AS lab_code", "unix_date(to_date(effective_date)) AS day"
        )
    )
    daily_latest = max_row_per_group(
        lab_results,
        ["patient_id", "lab_code", "day"],
        [
            "effective_date",
            "loaded_at",
            "observation_id",
            "value_quantity",
            "value_unit",
        ],
    )
    next_day = lead("day").over(
        Window.partitionBy("patient_id", "lab_code").orderBy("day")
    )
    validity_intervals = daily_latest.withColumn(
        "until", least(next_day, col("day") + days)
    ).selectExpr(
        "*",
        f"explode(sequence(floor((day + 1) / {days}), floor(until / {days}))) AS period",
    )
    onsets = first_onsets(conditions).selectExpr(
        "*",
        "unix_date(first_onset) AS onset_day",
        f"floor(onset_day / {days}) AS period",
    )
    return (
        validity_intervals.join(onsets, ["patient_id", "period"])
        .filter("day < onset_day AND onset_day <= until")
        .selectExpr(
            "patient_id",
            "code AS condition_code",
            "lab_code",
            "first_onset",
            "observation_id",
            "value_quantity AS value",
            "value_unit AS unit",
            "onset_day - day AS days_before",
        )
    )


def observations_to_visits(observations: DataFrame) -> DataFrame:
    """Convert each timestamped observation to its own visit, as input for `merge_visits`."""
    return observations.filter("effective_date IS NOT NULL").selectExpr(
        "patient_id",
        "effective_date AS visit_start",
        "effective_date AS visit_end",
        "1L AS row_count",
        f"bigint(category <=> '{VITAL_SIGNS}') AS vital_count",
        f"bigint(category <=> '{LABORATORY}') AS lab_count",
    )


def merge_visits(visits: DataFrame, gap_hours: int = VISIT_GAP_HOURS) -> DataFrame:
    """Sessionize each patient's visits by merging those at most `gap_hours` apart.

    Visits that start in the same `gap_hours` time slot always merge. Pre-aggregating by slot limits
    the window input to a few rows per day, however many readings a patient has.
    """
    gap_micros = gap_hours * _MICROS_PER_HOUR

    def aggregate_visits(df: DataFrame, group_key: str) -> DataFrame:
        return df.groupBy("patient_id", group_key).agg(
            expr("min(visit_start) AS visit_start"),
            expr("max(visit_end) AS visit_end"),
            *(expr(f"sum({column}) AS {column}") for column in _VISIT_COUNT_COLUMNS),
        )

    slot_sql = (
        f"unix_micros(visit_start) - pmod(unix_micros(visit_start), {gap_micros})"
    )
    slots = aggregate_visits(visits.withColumn("slot", expr(slot_sql)), "slot")
    window = Window.partitionBy("patient_id").orderBy("slot")
    previous_end = F.max("visit_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_count = expr(
        f"count_if(unix_micros(visit_start) - unix_micros(reach) > {gap_micros})"
    )
    sessionized = slots.withColumn("reach", previous_end).withColumn(
        "visit", gap_count.over(window)
    )
    return aggregate_visits(sessionized, "visit").drop("visit")
