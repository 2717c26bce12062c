"""A Markov chain projection of the custody level distribution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from musterbook.dates import DateLike
from musterbook.plans.attributes import custody_levels
from musterbook.plans.reviews import custody_level_transitions
from musterbook.sources import PERSON, Source, open_records


def custody_mix_projection(
    spark: SparkSession,
    source: Source,
    as_of: DateLike | None = None,
    reviews: int = 12,
) -> DataFrame:
    """Project the expected head count per custody level after each upcoming classification review.

    People start at their level on ``as_of`` (the first alphabetically if they have several) and
    move according to historical transition probabilities; a level with no outgoing transitions is
    an absorbing state. The history is first aggregated into the transition matrix, whose size
    depends only on the number of level codes, and each step is computed from that matrix.
    """
    records = open_records(spark, source)
    classified_df = custody_levels(spark, records, as_of).dropna().toDF(PERSON, "level")
    is_first_level = F.col("level") == F.min("level").over(Window.partitionBy(PERSON))
    current_df = classified_df.select(
        "level", is_first_level.cast("int").alias("people")
    )
    endpoints = F.array(
        F.struct(F.col("from_level").alias("level"), F.lit(False).alias("inward")),
        F.struct(F.col("to_level").alias("level"), F.lit(True).alias("inward")),
    )
    levels_df = (
        custody_level_transitions(spark, records)
        .select(F.inline(endpoints), F.struct("from_level", "share").alias("flow"))
        .unionByName(current_df, allowMissingColumns=True)
        .groupBy("level")
        .agg(
            F.coalesce(F.sum("people").cast("double"), F.lit(0.0)).alias("people"),
            (F.count_if(~F.col("inward")) == 0).alias("absorbing"),
            F.collect_list(F.when(F.col("inward"), F.col("flow"))).alias("inflows"),
        )
    )
    matrix_df = levels_df.agg(F.collect_list(F.struct("*")).alias("levels"))
    initial_state = F.map_from_arrays("levels.level", "levels.people")
    steps = F.array_repeat(F.lit(True), F.col("review"))
    return matrix_df.withColumn(
        "review", F.explode(F.sequence(F.lit(0), F.lit(reviews)))
    ).select(
        F.col("review").cast("long"),
        F.explode(
            F.aggregate(
                steps, initial_state, lambda state, _: _apply_review_transition(state)
            )
        ).alias("custody_level", "expected_people"),
    )


def _apply_review_transition(state: Column) -> Column:
    """Apply one Markov step to a map of custody level to expected head count."""

    def compute_expected_count(level: Column) -> Column:
        return F.aggregate(
            F.sort_array(level["inflows"]),
            F.when(level["absorbing"], state[level["level"]]).otherwise(0.0),
            lambda acc, flow: acc + state[flow["from_level"]] * flow["share"],
        )

    return F.map_from_arrays(
        "levels.level", F.transform("levels", compute_expected_count)
    )
