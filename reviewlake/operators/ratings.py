"""Business ratings that allow for how harsh each reviewer is.

Every reviewer and every business gets an offset from the mean of all stars.
The offsets are the ones that leave the smallest squared error, with a penalty
on large offsets that pulls those with few reviews towards 0.

Reviewers' offsets follow directly from those of businesses, so only the latter
are searched for, by conjugate gradients.  A round sends one number per business
to its reviewers and one per reviewer back.  Both ways are an equi-join with
``(user_id, business_id)`` pairs and a sum that each task begins on its own.
The driver sees three numbers a round.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.sources.workspace import remove_run_folder, saved


def adjusted_ratings(reviews: DataFrame, work: str, penalty: float = 5.0, tolerance: float = 1e-6) -> DataFrame:
    """One row per ``business_id`` of ``reviews``: its ``reviews``, their
    ``mean_stars`` and ``adjusted_stars``, the mean of all stars plus the
    business's offset.

    ``penalty`` counts like that many further reviews at offset 0.  No result is
    further than ``tolerance`` stars from the exact one.  Ids and stars must not
    be null.  ``work`` is a new folder for the rounds' results."""
    spark = reviews.sparkSession
    pairs = saved(
        reviews.groupBy("user_id", "business_id").agg(F.count(F.lit(1)).alias("n"), F.sum("stars").cast("double").alias("stars")),
        f"{work}/pairs",
    )
    total = pairs.agg(F.sum("stars") / F.sum("n")).first()[0]
    mean = F.lit(total).cast("double")

    def explained_by_reviewers(rows: DataFrame, value: Column) -> DataFrame:
        """Per business, the sum over its reviews of what their reviewers'
        offsets would be if ``value`` were what their reviews add up to."""
        offsets = rows.groupBy("user_id").agg((F.sum(value) / (F.sum("n") + penalty)).alias("offset"))
        return pairs.join(offsets, "user_id").groupBy("business_id").agg(F.sum(F.col("n") * F.col("offset")).alias("explained"))

    above_mean = F.col("stars") - F.col("n") * mean
    businesses = pairs.groupBy("business_id").agg(F.sum("n").alias("n"), F.sum("stars").alias("stars"))
    state = saved(
        businesses.join(explained_by_reviewers(pairs, above_mean), "business_id").select(
            "business_id", "n", "stars", F.lit(0.0).alias("offset"), (above_mean - F.col("explained")).alias("left")
        ),
        f"{work}/round=0",
    )
    weight = F.col("n") + penalty
    length, worst = F.sum(F.col("left") * F.col("left") / weight), F.max(F.abs("left"))
    state = state.withColumn("step", F.col("left") / weight)
    before, error = state.agg(length, worst).first()
    done = 0
    # The equations' diagonal outweighs the rest of each row by the penalty, so
    # no offset is wrong by more than the largest remainder over the penalty.
    while error is not None and error > tolerance * penalty:
        spread = explained_by_reviewers(pairs.join(state.select("business_id", "step"), "business_id"), F.col("n") * F.col("step"))
        moved = state.join(spread, "business_id").withColumn("change", weight * F.col("step") - F.col("explained")).drop("explained")
        moved = saved(moved, f"{work}/round={done + 1}")
        remove_run_folder(spark, f"{work}/round={done}")
        done += 1
        size = before / moved.agg(F.sum(F.col("step") * F.col("change"))).first()[0]
        state = moved.select(
            "business_id", "n", "stars", "step",
            (F.col("offset") + size * F.col("step")).alias("offset"),
            (F.col("left") - size * F.col("change")).alias("left"),
        )
        after, error = state.agg(length, worst).first()
        state = state.withColumn("step", F.col("left") / weight + (after / before) * F.col("step"))
        before = after
    return state.select(
        "business_id",
        F.col("n").alias("reviews"),
        (F.col("stars") / F.col("n")).alias("mean_stars"),
        (mean + F.col("offset")).alias("adjusted_stars"),
    )
