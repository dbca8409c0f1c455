"""Reports over the stored insights table: dashboard sheets by minute of
the hour, running and moving totals, hourly roll-ups, row checks and the
replacement of a recomputed span."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.time import HOUR_US, MINUTE_US, ceil_to, minute_of_hour
from ..schemas import INSIGHTS_COLUMNS
from ..session import materialize
from .series import running_sum, trailing_sum


def _minute() -> Column:
    return minute_of_hour("timestamp").alias("minute")


def users_by_minute(insights: DataFrame) -> DataFrame:
    """Total users per minute of the hour; different hours and days merge."""
    return (
        insights.groupBy(_minute())
        .agg(F.sum("Number_of_customer").alias("Number_of_customer"))
        .orderBy("minute")
    )


def gender_by_minute(insights: DataFrame) -> DataFrame:
    """Female and male totals per minute of the hour, one row per measure."""
    sums = insights.groupBy(_minute()).agg(
        F.sum("number_of_female").alias("number_of_female"),
        F.sum("number_of_male").alias("number_of_male"),
    )
    return sums.unpivot("minute", ["number_of_female", "number_of_male"], "measure", "value").orderBy(
        "minute", "measure"
    )


def _mean_by_minute(insights: DataFrame, mean_col: str) -> DataFrame:
    has = F.col(mean_col).isNotNull()
    return (
        insights.groupBy(_minute())
        .agg(
            F.sum(mean_col).alias(mean_col),
            F.sum(F.when(has, F.col(mean_col) * F.col("Number_of_customer"))).alias("_w"),
            F.sum(F.when(has, F.col("Number_of_customer"))).alias("_n"),
        )
        .select(
            "minute",
            mean_col,
            F.try_divide(F.col("_w"), F.col("_n").cast("double")).alias(f"weighted_{mean_col}"),
        )
        .orderBy("minute")
    )


def age_by_minute(insights: DataFrame) -> DataFrame:
    """Sum of per-window mean ages per minute of the hour, as the dashboard
    shows it, with the user-weighted mean beside it."""
    return _mean_by_minute(insights, "avg_customer_age")


def reg_age_by_minute(insights: DataFrame) -> DataFrame:
    return _mean_by_minute(insights, "avg_customer_registred_age")


def users_per_timestamp(insights: DataFrame) -> DataFrame:
    return insights.groupBy("timestamp").agg(F.sum("Number_of_customer").alias("Number_of_customer"))


def running_user_total(insights: DataFrame) -> DataFrame:
    """Users per stored timestamp and the running total over all earlier
    and equal timestamps, never reset."""
    per_ts = users_per_timestamp(insights)
    return running_sum(per_ts, "timestamp", ["Number_of_customer"], ["running_total"]).select(
        "timestamp", "Number_of_customer", F.col("running_total").cast("long").alias("running_total")
    )


def moving_avg_users(insights: DataFrame, minutes: int = 15) -> DataFrame:
    """Users per stored timestamp and the trailing average over the last
    ``minutes`` minutes (timestamps in (t - minutes, t]), empty minutes
    counting zero."""
    per_ts = users_per_timestamp(insights)
    span = minutes * MINUTE_US
    summed = trailing_sum(per_ts, "timestamp", "Number_of_customer", "_sum", span - 1, 0)
    return summed.select(
        "timestamp",
        F.col("Number_of_customer").alias("users"),
        (F.col("_sum") / F.lit(float(minutes))).alias("avg_15m"),
    )


def rollup_hourly(insights: DataFrame) -> DataFrame:
    """Stored minute rows rolled up to hours, exact repeats counted once;
    each row belongs to the hour its timestamp rounds up to."""
    distinct = insights.dropDuplicates()
    hour = ceil_to("timestamp", HOUR_US).alias("timestamp")
    n = F.col("Number_of_customer")

    def weighted(c: str) -> list[Column]:
        has = F.col(c).isNotNull()
        return [
            F.sum(F.when(has, F.col(c) * n)).alias(f"_w_{c}"),
            F.sum(F.when(has, n)).alias(f"_n_{c}"),
        ]

    g = distinct.groupBy(hour).agg(
        F.sum("Number_of_customer").alias("Number_of_customer"),
        F.sum("number_of_male").alias("number_of_male"),
        F.sum("number_of_female").alias("number_of_female"),
        *weighted("avg_customer_age"),
        *weighted("avg_customer_registred_age"),
    )
    return g.select(
        "timestamp",
        "Number_of_customer",
        "number_of_male",
        "number_of_female",
        *[
            F.try_divide(F.col(f"_w_{c}"), F.col(f"_n_{c}").cast("double")).alias(c)
            for c in ("avg_customer_age", "avg_customer_registred_age")
        ],
    )


def row_checks(insights: DataFrame) -> DataFrame:
    """One row per stored row and failed check, carrying the row's values.

    Row-local checks come from one projection.  Exact repeats come from a
    count per distinct row: a row stored k times yields k - 1 findings.
    """
    cols = [F.col(c) for c in INSIGHTS_COLUMNS]
    n, m, f = F.col("Number_of_customer"), F.col("number_of_male"), F.col("number_of_female")
    age, reg = F.col("avg_customer_age"), F.col("avg_customer_registred_age")

    def out_of_range(c: Column) -> Column:
        return c.isNotNull() & ((c < 0) | (c > 150))

    checks = [
        ("null_field", F.greatest(*[c.isNull() for c in cols])),
        ("split_mismatch", n.isNotNull() & m.isNotNull() & f.isNotNull() & (m + f != n)),
        ("bad_count", (n < 1) | (m < 0) | (f < 0)),
        (
            "not_minute_aligned",
            F.pmod(F.unix_micros("timestamp"), F.lit(MINUTE_US)) != 0,
        ),
        ("age_out_of_range", out_of_range(age) | out_of_range(reg)),
    ]
    names = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks]),
        lambda x: x.isNotNull(),
    )
    local = insights.select(*cols, F.explode(names).alias("check"))
    repeats = (
        insights.groupBy(*INSIGHTS_COLUMNS)
        .agg(F.count(F.lit(1)).alias("_k"))
        .where(F.col("_k") > 1)
        .select(*cols, F.explode(F.array_repeat(F.lit("exact_repeat"), (F.col("_k") - 1).cast("int"))).alias("check"))
    )
    return local.unionByName(repeats)


def replace_span(existing: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Merge recomputed insights into the stored table: stored rows inside
    [first, last] recomputed timestamp are replaced, stored rows outside it
    stay with exact repeats collapsed.  Applying the merge to its own result
    gives the same table."""
    recomputed = materialize(recomputed)
    bounds = recomputed.agg(F.min("timestamp").alias("_lo"), F.max("timestamp").alias("_hi"))
    lo, hi = bounds.select("_lo").scalar(), bounds.select("_hi").scalar()
    outside = existing.where(~((F.col("timestamp") >= lo) & (F.col("timestamp") <= hi)) | lo.isNull())
    kept = outside.dropDuplicates()
    return kept.unionByName(recomputed.select(*INSIGHTS_COLUMNS))
