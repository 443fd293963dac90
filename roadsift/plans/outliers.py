"""What stands out among the current accidents: deadly authorities and odd combinations of codes."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadsift.functions.columns import fatal_flag, normalise_code_text
from roadsift.operators.persist import materialize
from roadsift.plans.reports import KEY, current_accidents

CIRCUMSTANCES = ["Speed_limit", "Light_Conditions", "Urban_or_Rural_Area", "First_Road_Class"]
# In alphabetical order, as are the two fields of a pair.
CODES = ["First_Road_Class", "Junction_Control", "Junction_Detail", "Light_Conditions",
         "Road_Surface_Conditions", "Road_Type", "Second_Road_Class", "Speed_limit",
         "Urban_or_Rural_Area", "Weather_Conditions"]
SAME_LIFT = 1e-9


def authority_excess_fatalities(spark: SparkSession, base_path: str) -> DataFrame:
    """Fatal accidents per highway authority, and how many its accidents' circumstances explain.

    An accident is expected to be fatal as often as all accidents in the same circumstances are. ``z``
    measures the excess in standard deviations.
    """
    rated = current_accidents(spark, base_path).where("Accident_Severity IS NOT NULL")
    cells = rated.groupBy(normalise_code_text("Local_Authority_Highway").alias("authority"),
                          *CIRCUMSTANCES).agg(F.count("*").alias("accidents"), F.sum(fatal_flag()).alias("fatal"))
    # One row per authority and circumstances: a window holds no more rows than there are authorities.
    alike = Window.partitionBy(*CIRCUMSTANCES)
    p = F.sum("fatal").over(alike) / F.sum("accidents").over(alike)
    sums = cells.withColumn("p", p).groupBy("authority").agg(
        F.sum("accidents").alias("accidents"), F.sum("fatal").alias("fatal"),
        F.sum(F.col("accidents") * F.col("p")).alias("expected"),
        F.sum(F.col("accidents") * F.col("p") * (1 - F.col("p"))).alias("variance"))
    return sums.select(
        "authority", "accidents", "fatal", "expected", F.try_divide("fatal", "expected").alias("ratio"),
        F.round(F.try_divide(F.col("fatal") - F.col("expected"), F.sqrt("variance")), 6).alias("z"))


def rarest_pairs(rows: DataFrame, fields: list[str]) -> DataFrame:
    """Per distinct set of values: the two of them that occur together least, given how common each is.

    Returns ``values``, a struct of the fields, with field_a, field_b, seen (rows with both values), expected
    (rows that would have both if they were independent) and lift = seen / expected. ``fields`` are in
    alphabetical order; null is a value like others.
    """
    sets = materialize(rows.groupBy(F.struct(*fields).alias("values")).agg(F.count("*").alias("rows")))
    pairs = sets.select("values", "rows", F.inline(F.array(*[
        F.struct(F.lit(a).alias("field_a"), F.lit(b).alias("field_b"),
                 F.struct(F.col(f"values.{a}").alias("a"), F.col(f"values.{b}").alias("b")).alias("both"))
        for a, b in combinations(fields, 2)])))
    pair = ["field_a", "field_b"]
    seen = pairs.groupBy(*pair, "both").agg(F.sum("rows").alias("seen"))

    def common(*values: str) -> F.Column:
        return F.sum("seen").over(Window.partitionBy(*pair, *values))

    # One row per pair of codes: the code lists bound these windows, not the number of accidents.
    expected = seen.withColumn("expected", common("both.a") * common("both.b") / common())
    rated = pairs.join(expected, [*pair, "both"]).select("values", F.struct(
        *pair, "seen", "expected", (F.col("seen") / F.col("expected")).alias("lift")).alias("pair"))
    least = F.array_min(F.transform("pairs", lambda x: x.lift)) + SAME_LIFT
    return rated.groupBy("values").agg(F.collect_list("pair").alias("pairs")).select("values", F.array_min(
        F.filter("pairs", lambda x: x.lift <= least)).alias("rarest")).select("values", "rarest.*")


def unusual_accident_records(spark: SparkSession, base_path: str) -> DataFrame:
    """Every current accident with its least usual pair of codes; a small lift marks a strange record."""
    current = materialize(current_accidents(spark, base_path).select(KEY, *CODES))
    return current.select(KEY, F.struct(*CODES).alias("values")).join(
        rarest_pairs(current, CODES), "values").drop("values")
