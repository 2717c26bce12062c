"""A seasonal forecast of each facility's head count."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from musterbook.dates import DateLike, month_end, to_date
from musterbook.functions import date_literal
from musterbook.plans.history import LOCATION
from musterbook.plans.population import daily_population
from musterbook.sources import HISTORY_START, Source, open_records
from musterbook.storage import materialize

log = logging.getLogger(__name__)

# Pseudo-count of people with zero growth. It shrinks the growth factor toward 1, so that random
# fluctuations in a very small population aren't extrapolated.
PRIOR_SAMPLE_SIZE = 1000


def population_forecast(
    spark: SparkSession, source: Source, cutoff: DateLike | None = None, months: int = 6
) -> DataFrame:
    """Forecast each facility's head count for the month ends after the month of ``cutoff``.

    The model has one growth factor per forecast horizon, covering both seasonality and trend. It is
    the Poisson maximum-likelihood fit to all facilities over the same months of every earlier year,
    where the n-th year of the history has weight n. No data after the cutoff month is used. By
    default the forecast ends on the report date, so that it can be backtested against the
    ``actual`` counts, which are null for future month ends.
    """
    records = open_records(spark, source)
    origin = (
        month_end(records.report_date(), -months) if cutoff is None else to_date(cutoff)
    )
    origin = month_end(origin)
    if not 1 <= months <= 12 or origin >= records.today:
        raise ValueError(
            "a forecast needs a cut-off month that has ended and 1 to 12 months ahead"
        )
    num_years = (
        (origin.year - HISTORY_START.year) * 12 + origin.month - HISTORY_START.month
    ) // 12
    if num_years < 1:
        raise ValueError(
            f"a forecast needs a year of history before its cut-off, {origin}"
        )
    month_offset = F.months_between("day", date_literal(origin)).cast("int")
    # For each facility, map the month offset from the cutoff to the month-end head count.
    series_df = (
        daily_population(spark, records)
        .filter((F.col("day") == F.last_day("day")) & (month_offset <= months))
        .groupBy(LOCATION)
        .agg(
            F.map_from_entries(F.collect_list(F.struct(month_offset, "people"))).alias(
                "people"
            )
        )
        .withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(months))))
    )
    head_counts = F.col("people")
    horizon = F.col("ahead")
    weights = {
        -12 * years_ago: num_years + 1 - years_ago
        for years_ago in range(1, num_years + 1)
    }
    base_count = sum(weight * head_counts[offset] for offset, weight in weights.items())
    target_count = sum(
        weight
        * F.when(head_counts[offset] > 0, head_counts[horizon + offset]).otherwise(0)
        for offset, weight in weights.items()
    )
    base_total, target_total = (
        F.sum(n).over(Window.partitionBy("ahead")) for n in (base_count, target_count)
    )
    growth = (target_total + num_years * PRIOR_SAMPLE_SIZE) / (
        base_total + num_years * PRIOR_SAMPLE_SIZE
    )
    forecasts_df = materialize(
        series_df.select(
            LOCATION,
            F.last_day(F.add_months(date_literal(origin), horizon)).alias("month_end"),
            head_counts[horizon].alias("actual"),
            (head_counts[0] * growth).alias("forecast"),
            head_counts[0].alias("last_count"),
        )
    )
    errors = forecasts_df.agg(
        *(
            F.sum(F.abs(F.col(prediction) - F.col("actual")))
            for prediction in ("forecast", "last_count")
        )
    ).first()
    log.info(
        "absolute error of the forecasts: %s; of repeating the last count: %s", *errors
    )
    return forecasts_df.drop("last_count")
