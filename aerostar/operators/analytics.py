"""Reports over the star schema.

The fact table is the only large input.  Where a report joins it to a
dimension, the fact is first aggregated on the join key (a partial aggregate
runs before the shuffle, so a hot operator or maker is collapsed map-side) and
only then joined, so the join moves one row per key instead of one per
accident.  Each dimension row is distinct on its key, so aggregating first and
joining after gives exactly the join-then-aggregate result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

TOP_OPERATORS = 10
# log2 of the distinct-count sketch's register count: 4096 registers, about
# 1.6% relative standard error once the sketch leaves its exact coupon modes.
DISTINCT_LG_K = 12
# Rank error of the quantile sketch is about 1 / accuracy.
QUANTILE_ACCURACY = 1000


def _fatal_count():
    return F.count_if(F.col("is_fatal")).cast("bigint")


def operator_crash_totals(fact: DataFrame, dim_operator: DataFrame) -> DataFrame:
    """Crashes and fatalities per operator dimension row.

    A fact row matches when the operator is equal and the country is equal or
    both NULL; the join uses a null-safe key for that.
    """
    per_key = (
        fact.where(F.col("operator").isNotNull())
        .groupBy("operator", "country")
        .agg(F.count(F.lit(1)).alias("crashes"), F.sum("fatalities").alias("fatalities"))
    )
    d = dim_operator.alias("d")
    a = per_key.alias("a")
    joined = d.join(
        a,
        (F.col("d.operator") == F.col("a.operator")) & F.col("d.country").eqNullSafe(F.col("a.country")),
        "left",
    )
    return joined.select(
        F.col("d.operator").alias("operator"),
        F.col("d.country").alias("country"),
        F.coalesce(F.col("a.crashes"), F.lit(0)).cast("bigint").alias("crashes"),
        F.col("a.fatalities").cast("bigint").alias("fatalities"),
    )


def monthly_crash_counts(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Crashes, fatal crashes and fatalities per (year, month) of the date dimension.

    The fact is first reduced to one row per day, and the date dimension holds
    at most one row per calendar day, so both join sides are bounded by the
    calendar rather than the accident count.  Spark broadcasts the dimension
    when its measured size is under the broadcast threshold and falls back to
    a sort-merge join otherwise.
    """
    per_day = (
        fact.where(F.col("crash_date").isNotNull())
        .groupBy("crash_date")
        .agg(
            F.count(F.lit(1)).alias("crashes"),
            _fatal_count().alias("fatal_crashes"),
            F.sum("fatalities").alias("fatalities"),
        )
    )
    joined = per_day.join(dim_date, per_day["crash_date"] == dim_date["date"], "inner")
    return joined.groupBy("year", "month").agg(
        F.sum("crashes").cast("bigint").alias("crashes"),
        F.sum("fatal_crashes").cast("bigint").alias("fatal_crashes"),
        F.sum("fatalities").cast("bigint").alias("fatalities"),
    )


def maker_safety_summary(fact: DataFrame, dim_aircraft: DataFrame) -> DataFrame:
    """Accidents and survival per aircraft maker, through the aircraft dimension.

    ``aboard`` and ``survivors`` are summed over rows where both are known, and
    ``survival_pct`` is ``100 * survivors / aboard`` of those sums.
    """
    both_known = F.col("aboard").isNotNull() & F.col("survivors").isNotNull()
    per_type = (
        fact.where(F.col("aircraft_type").isNotNull())
        .groupBy("aircraft_type")
        .agg(
            F.count(F.lit(1)).alias("crashes"),
            _fatal_count().alias("fatal_crashes"),
            F.sum(F.when(both_known, F.col("aboard"))).alias("aboard"),
            F.sum(F.when(both_known, F.col("survivors"))).alias("survivors"),
        )
    )
    joined = per_type.join(dim_aircraft, per_type["aircraft_type"] == dim_aircraft["full_type"], "inner")
    summed = joined.groupBy("aircraft_maker").agg(
        F.sum("crashes").cast("bigint").alias("crashes"),
        F.sum("fatal_crashes").cast("bigint").alias("fatal_crashes"),
        F.sum("aboard").cast("bigint").alias("aboard"),
        F.sum("survivors").cast("bigint").alias("survivors"),
    )
    pct = F.try_divide(F.lit(100.0) * F.col("survivors").cast("double"), F.col("aboard").cast("double"))
    return summed.withColumn("survival_pct", F.when(F.col("aboard") != 0, pct))


def fatalities_by_year(fact: DataFrame) -> DataFrame:
    """Crashes, fatal crashes and the people sums per accident year."""
    return fact.groupBy("year").agg(
        F.count(F.lit(1)).alias("crashes"),
        _fatal_count().alias("fatal_crashes"),
        F.sum("aboard").cast("bigint").alias("aboard"),
        F.sum("fatalities").cast("bigint").alias("fatalities"),
        F.sum("ground").cast("bigint").alias("ground"),
    )


def severity_by_year(fact: DataFrame) -> DataFrame:
    """Accidents per (year, severity class)."""
    return fact.groupBy("year", "crash_severity").agg(F.count(F.lit(1)).alias("crashes"))


def fatalities_by_country(fact: DataFrame) -> DataFrame:
    """Crashes and fatalities per accident country; NULL and ``''`` are groups of their own."""
    return fact.groupBy("country").agg(
        F.count(F.lit(1)).alias("crashes"),
        F.sum("fatalities").cast("bigint").alias("fatalities"),
    )


def top_operators_by_fatalities(fact: DataFrame, k: int = TOP_OPERATORS) -> DataFrame:
    """Operators ranked by total fatalities; every operator with rank <= k, ties kept.

    rank is 1 + the number of operators with a larger total.  An operator has
    rank <= k exactly when its total is at least the k-th largest total, so the
    job finds that threshold with a distributed top-k (``TakeOrderedAndProject``:
    k rows per task, then a merge) in a scalar subquery, keeps the operators
    at or above it, and ranks their distinct totals, at most k, however many
    operators tie.  The whole report stays one lazy plan.
    """
    totals = (
        fact.where(F.col("operator").isNotNull())
        .groupBy("operator")
        .agg(
            F.sum("fatalities").cast("bigint").alias("fatalities"),
            F.count(F.lit(1)).alias("crashes"),
        )
        .where(F.col("fatalities").isNotNull())
    )
    # The subquery keeps both totals, so its shuffle equals the main one and is reused.
    top = totals.orderBy(F.col("fatalities").desc()).limit(k)
    threshold = top.select(F.min(F.struct("fatalities", "crashes"))["fatalities"]).scalar()
    kept = totals.where(F.col("fatalities") >= threshold)
    larger = Window.orderBy(F.col("fatalities").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = kept.groupBy("fatalities").agg(F.count(F.lit(1)).alias("n")).select(
        "fatalities", (F.coalesce(F.sum("n").over(larger), F.lit(0)) + 1).alias("rank")
    )
    return kept.join(F.broadcast(ranks), "fatalities").select("operator", "fatalities", "crashes", F.col("rank").cast("int").alias("rank"))


def operator_country_spread(dim_operator: DataFrame) -> DataFrame:
    """Distinct non-null countries per operator, and whether a NULL country occurs.

    Dimension rows are distinct (country, operator) pairs, so counting the
    non-null countries of an operator already counts distinct countries.
    """
    return dim_operator.groupBy("operator").agg(
        F.count("country").alias("n_countries"),
        F.max(F.col("country").isNull()).alias("has_unknown"),
    )


def approx_distinct_operators_by_year(fact: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Sketch estimate of the distinct non-null operators per year.

    Uses the DataSketches HLL sketch: while a year has few distinct values it
    keeps their 26-bit hash coupons and counts those, which is exact unless two
    values share a coupon (about 3 in a million for 20 values), and only beyond
    a few hundred values it switches to HLL registers.  The sketches are small, merge
    across tasks in the partial aggregate, and could be stored for rollups.
    """
    return fact.groupBy("year").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("operator", lg_k)).cast("bigint").alias("approx_operators")
    )


def approx_fatality_quantiles(fact: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of fatalities per year (Greenwald-Khanna sketch)."""
    q = F.percentile_approx("fatalities", [0.5, 0.9], accuracy)
    return (
        fact.where(F.col("fatalities").isNotNull())
        .groupBy("year")
        .agg(q.alias("q"))
        .select(
            "year",
            F.col("q")[0].cast("int").alias("p50"),
            F.col("q")[1].cast("int").alias("p90"),
        )
    )


def survival_by_decade(fact: DataFrame) -> DataFrame:
    """Accidents and survival per decade of the accident year.

    ``aboard`` and ``survivors`` are summed over rows where both are known;
    ``survival_pct`` is ``100 * survivors / aboard`` of those sums.
    """
    both_known = F.col("aboard").isNotNull() & F.col("survivors").isNotNull()
    decade = (F.floor(F.col("year") / 10) * 10).cast("int")
    summed = fact.groupBy(decade.alias("decade")).agg(
        F.count(F.lit(1)).alias("crashes"),
        _fatal_count().alias("fatal_crashes"),
        F.sum(F.when(both_known, F.col("aboard"))).cast("bigint").alias("aboard"),
        F.sum(F.when(both_known, F.col("survivors"))).cast("bigint").alias("survivors"),
    )
    pct = F.try_divide(F.lit(100.0) * F.col("survivors").cast("double"), F.col("aboard").cast("double"))
    return summed.withColumn("survival_pct", F.when(F.col("aboard") != 0, pct))


def fatalities_rollup(fact: DataFrame) -> DataFrame:
    """Crashes and fatalities per (country, year), per country and in total.

    One ``ROLLUP`` aggregate: Spark expands each row into its three grouping
    levels before the partial aggregate, so all levels share one shuffle.
    ``level`` tells the rows apart (0 for country and year, 1 for a country
    total, 3 for the grand total), since a NULL country is also a real group.
    """
    return fact.rollup("country", "year").agg(
        F.grouping_id().cast("int").alias("level"),
        F.count(F.lit(1)).alias("crashes"),
        F.sum("fatalities").cast("bigint").alias("fatalities"),
    ).select("level", "country", "year", "crashes", "fatalities")


def operator_activity_span(fact: DataFrame) -> DataFrame:
    """Per operator: first and last accident date, distinct accident years and crashes.

    Operators are compared exactly; rows without a date count as crashes but
    not as years or dates.
    """
    return fact.where(F.col("operator").isNotNull()).groupBy("operator").agg(
        F.min("crash_date").alias("first_crash"),
        F.max("crash_date").alias("last_crash"),
        F.count_distinct(F.when(F.col("crash_date").isNotNull(), F.col("year"))).alias("active_years"),
        F.count(F.lit(1)).alias("crashes"),
    )


def deadliest_crashes_by_year(fact: DataFrame, k: int = 3) -> DataFrame:
    """The accidents with the most fatalities in each year, ties kept.

    rank is 1 + the number of that year's accidents with more fatalities;
    accidents with unknown fatalities are not ranked.  A window over each
    year's accidents would sort a whole year in one task, and a peak year can
    hold a large share of all rows.  Instead the accidents are first counted
    per (year, fatalities); a window over those counts, a few hundred
    distinct values per year, gives the rank of each value; only rows whose
    value ranks within k are then kept, through a join with that small table.
    """
    known = fact.where(F.col("fatalities").isNotNull())
    per_value = known.groupBy("year", "fatalities").agg(F.count(F.lit(1)).alias("_n"))
    larger_first = Window.partitionBy("year").orderBy(F.col("fatalities").desc())
    above = F.coalesce(
        F.sum("_n").over(larger_first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    ranks = (
        per_value.withColumn("rank", (above + 1).cast("int"))
        .where(F.col("rank") <= k)
        .select("year", "fatalities", "rank")
    )
    kept = known.join(ranks, ["year", "fatalities"], "inner")
    return kept.select(
        "year", "rank", "crash_date", "location", "operator", "aircraft_type", "fatalities"
    )


def operator_accident_free_spans(fact: DataFrame) -> DataFrame:
    """Per operator, the longest time from one accident day to the next.

    ``accident_days`` counts distinct days; ``longest_span_days`` lies between ``span_start`` and
    ``span_end``, the earliest of equally long spans.  An operator with one accident day has
    null there.  The window runs over distinct days, of which there are at most a few ten
    thousand, so an operator with a large share of all accidents stays small.
    """
    dated = fact.where(F.col("operator").isNotNull() & F.col("crash_date").isNotNull())
    days = dated.select("operator", "crash_date").distinct()
    start = F.lag("crash_date").over(Window.partitionBy("operator").orderBy("crash_date"))
    spans = days.select("operator", F.col("crash_date").alias("end"), start.alias("start"))
    length = F.datediff("end", "start")
    earliest_first = F.datediff(F.lit("1900-01-01").cast("date"), F.col("start"))
    span = F.struct(length.alias("length"), earliest_first.alias("earliest_first"), "start", "end")
    longest = spans.groupBy("operator").agg(
        F.count(F.lit(1)).alias("accident_days"), F.max(F.when(F.col("start").isNotNull(), span)).alias("longest")
    )
    return longest.select(
        "operator",
        "accident_days",
        F.col("longest.length").alias("longest_span_days"),
        F.col("longest.start").alias("span_start"),
        F.col("longest.end").alias("span_end"),
    )
