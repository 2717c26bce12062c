"""Fast estimates from fixed-size sketches, for dashboards that don't need exact figures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.functions import year_of
from musterbook.operators import split_by_period
from musterbook.plans.history import LOCATION, get_stay_spans
from musterbook.plans.movements import completed_stays
from musterbook.sources import PERSON, Source, open_records

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000


def approx_people_held(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the distinct count of people held per facility and year; null keys mark totals.

    One HyperLogLog sketch is built per facility and year, and totals are unions of those sketches.
    """
    yearly_spans_df = split_by_period(
        get_stay_spans(open_records(spark, source)), "year", "year"
    )
    return (
        yearly_spans_df.groupBy(LOCATION, year_of("year").alias("year"))
        .agg(F.hll_sketch_agg(PERSON, SKETCH_BITS).alias("sketch"))
        .cube(LOCATION, "year")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("people"))
    )


def approx_stay_percentiles(
    spark: SparkSession,
    source: Source,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate percentiles of completed stay lengths per facility; a null key marks the total."""
    fractions = [percentile / 100 for percentile in percentiles]
    percentiles_df = (
        completed_stays(open_records(spark, source))
        .rollup(LOCATION)
        .agg(
            F.count("*").alias("stays"),
            F.percentile_approx("days", fractions, PERCENTILE_ACCURACY).alias(
                "lengths"
            ),
        )
    )
    percentile = F.lit(list(percentiles))[F.col("position")].cast("long")
    return percentiles_df.select(
        "*", F.posexplode("lengths").alias("position", "days")
    ).select(LOCATION, percentile.alias("percentile"), "stays", "days")
