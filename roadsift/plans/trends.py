"""What the delivery times of records tell: late accidents still to come, and features that drift."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsift.functions.columns import accident_date
from roadsift.plans import study as S
from roadsift.sources.tables import read_table


def month_number(day: str) -> F.Column:
    """Calendar months since the year 0, so that differences count months."""
    return F.year(day) * 12 + F.month(day) - 1


def delay_counts(deliveries: DataFrame) -> DataFrame:
    """(month, delay, accidents): how many months after its own each accident was first delivered.

    The first delivery decides both, so revisions and repeated rows change nothing. Accidents without a
    valid date are left out.
    """
    dated = deliveries.where(F.col(S.KEY).isNotNull()).select(
        S.KEY, "loaded_at", accident_date("Date").alias("day"))
    first = dated.groupBy(S.KEY).agg(F.min_by("day", "loaded_at").alias("day"), F.min("loaded_at").alias("at"))
    return first.where("day IS NOT NULL").groupBy(
        month_number("day").alias("month"),
        F.greatest(month_number("at") - month_number("day"), F.lit(0)).alias("delay")).agg(
        F.count("*").alias("accidents"))


def growth_by_delay(counts: Counter, as_of: int) -> dict[int, float]:
    """By what factor a month's count grows when deliveries of one more month of delay arrive.

    ``counts`` holds accidents by (month, delay). A factor comes from all months old enough to know the grown
    count before the month ``as_of``. Delays that no accident had are left out: they add nothing.
    """
    factors = {}
    for delay in {d for m, d in counts if d > 0 and m + d < as_of}:
        old_enough = {(m, d): n for (m, d), n in counts.items() if m + delay < as_of}
        before = sum(n for (_, d), n in old_enough.items() if d < delay)
        added = sum(n for (_, d), n in old_enough.items() if d == delay)
        factors[delay] = 1 + added / before if before else 1.0
    return factors


def monthly_accidents_nowcast(spark: SparkSession, base_path: str, as_of: str = "2018-01") -> DataFrame:
    """Per month before ``as_of``: accidents reported by then, the final number to expect, and the true one.

    The expected number grows the reported one by the delays of earlier months (chain ladder). Only the counts
    per month and delay reach the driver.
    """
    year, month = map(int, as_of.split("-"))
    now = year * 12 + month - 1
    counts = Counter({(r.month, r.delay): r.accidents
                      for r in delay_counts(read_table(spark, base_path, "accidents")).collect()})
    factors = growth_by_delay(counts, now)
    reported, final = Counter(), Counter()
    for (m, delay), n in counts.items():
        final[m] += n
        reported[m] += n if m + delay < now else 0
    rows = []
    for m in sorted(m for m in reported if m < now and reported[m]):
        expected = float(reported[m])
        for delay in sorted(d for d in factors if m + d >= now):
            expected *= factors[delay]
        rows.append((f"{m // 12:04d}-{m % 12 + 1:02d}", reported[m], expected, final[m]))
    return spark.createDataFrame(rows, "month string, reported long, expected double, final long")


def value_counts_by_delivery(spark: SparkSession, base_path: str) -> DataFrame:
    """(loaded_at's month and whole time, feature, value, rows) of the deduplicated merged rows.

    A vehicle's casualties are counted before the joins, so the merged rows are never built.
    """
    t = S.deduplicated_exports(spark, base_path)
    casualties = t["casualties"].distinct().groupBy(S.KEY, S.VEHICLE).agg(F.count("*").alias("rows"))
    vehicles = t["vehicles"].select(S.KEY, S.VEHICLE, *S.VEHICLE_FEATURES).join(casualties, [S.KEY, S.VEHICLE])
    return vehicles.join(t["accidents"].select(S.KEY, "loaded_at", *S.ACCIDENT_FEATURES), S.KEY).select(
        "loaded_at", "rows", *S.FEATURES)


def drift(rows: DataFrame, features: list[str], since: str) -> DataFrame:
    """Per month of delivery from ``since`` on and feature: how far its values are from the earlier rows'.

    ``rows`` has the columns loaded_at, rows (how many it stands for) and the features. The distance is the
    Jensen-Shannon divergence, 0 for equal shares of all values and 1 for no common value. ``new_rows``
    hold a value that no earlier row has. -1 and null are values like others. Nothing comes out without
    earlier rows.
    """
    start = F.lit(since).cast(rows.schema["loaded_at"].dataType)
    month = F.when(F.col("loaded_at") >= start, F.date_format("loaded_at", "yyyy-MM")).otherwise("base")
    counts = rows.where("loaded_at IS NOT NULL").select(month.alias("month"), "rows", *features).unpivot(
        ["month", "rows"], features, "feature", "value").groupBy("month", "feature", "value").agg(
        F.sum("rows").alias("rows"))
    base, new = counts.where("month = 'base'"), counts.where("month <> 'base'")
    totals = base.groupBy("feature").agg(F.sum("rows").alias("base_total"))
    base = base.select("feature", F.col("value").alias("base_value"), F.col("rows").alias("base_rows"))
    months = new.groupBy("month", "feature").agg(F.sum("rows").alias("total"))
    shares = new.join(months, ["month", "feature"]).join(totals, "feature").join(
        base.withColumnRenamed("feature", "base_feature"),
        (F.col("feature") == F.col("base_feature")) & F.col("value").eqNullSafe(F.col("base_value")), "left")
    p = F.col("rows") / F.col("total")
    q = F.coalesce(F.col("base_rows"), F.lit(0)) / F.col("base_total")
    term = p * F.log2(2 * p / (p + q)) + F.when(q > 0, q * F.log2(2 * q / (p + q))).otherwise(0.0)
    # A value that the month lacks adds its whole share of the earlier rows.
    divergence = (F.sum(term) + 1 - F.sum(q)) / 2
    return shares.groupBy("month", "feature").agg(
        F.sum("rows").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("base_rows").isNull(), F.col("rows"))), F.lit(0)).alias("new_rows"),
        F.greatest(F.lit(0.0), F.least(F.lit(1.0), divergence)).alias("divergence"))


def feature_drift_by_month(spark: SparkSession, base_path: str,
                           since: str = "2017-01-01 00:00:00") -> DataFrame:
    """Whether the merged rows delivered in each month still look like those delivered before ``since``."""
    return drift(value_counts_by_delivery(spark, base_path), S.FEATURES, since)
