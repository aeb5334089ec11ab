"""Estimate incremental spend per promo code using matched difference-in-differences.

A user is treated on the date of their first purchase with a code. Their controls purchased on the
same date, had a similar purchase count and spend in the previous week (coarsened exact matching),
never used that code, and used no other code within a week of that date. The effect is the treated
user's change in spend from the week before to the week after, minus that of the controls. The
treatment date is excluded because more purchases on a day make promo use more likely. Partially
covered weeks are scaled to a full week. The estimate is observational: it cannot correct for
confounders that past spend does not reflect.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    datediff,
    expr,
    floor,
    least,
    lit,
    log1p,
    log2,
    posexplode,
    sqrt,
    struct,
    try_divide,
    unix_date,
)

from tallyhouse.core.directories import deduplicate_promos
from tallyhouse.core.rates import to_base_currency, with_closing_rate
from tallyhouse.functions import rules
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.latest import latest_by_key
from tallyhouse.scratch import materialize
from tallyhouse.sources.dataset import open_dataset

SPAN_DAYS = 7

# With fewer controls than this, the next coarser stratum is preferred.
MIN_CONTROLS = 3

# Columns used to match controls to a treated user, from the finest stratum to the coarsest.
_STRATA = (
    ("date", "count_band", "spend_band"),
    ("date", "count_band"),
    ("date",),
    ("has_past",),
)

_PROMO_CODE_COLUMN = "promo_code_id"
_STRATUM_KEY = ("width", "stratum")
_MOMENT_COLUMNS = ("controls", "total", "squares")


def _build_user_purchase_days(purchase_totals: DataFrame) -> DataFrame:
    """Compute the matching covariates and spend ``change`` per user and purchase date.

    The change is null on the last date in the data, which has no post-period.
    """
    first_day, last_day = map(
        lit, purchase_totals.agg(F.min("date"), F.max("date")).first()
    )
    window = Window.partitionBy("user_id").orderBy(unix_date("date"))

    def scaled_weekly_sum(
        column: str, start: int, end: int, days_covered: Column
    ) -> Column:
        total = coalesce(F.sum(column).over(window.rangeBetween(start, end)), lit(0))
        return try_divide(total * SPAN_DAYS, least(days_covered, lit(SPAN_DAYS)))

    def pre_period_sum(column: str) -> Column:
        return coalesce(
            scaled_weekly_sum(column, -SPAN_DAYS, -1, datediff("date", first_day)),
            lit(0),
        )

    post_period_spend = scaled_weekly_sum(
        "spend", 1, SPAN_DAYS, datediff(last_day, "date")
    )
    return (
        purchase_totals.groupBy("user_id", "date")
        .agg(
            F.sum("purchases").alias("purchases"),
            F.sum("spend").alias("spend"),
            bool_or(rules.has_promo()).alias("used_promo"),
        )
        .select(
            "user_id",
            "date",
            F.max("used_promo")
            .over(window.rangeBetween(-SPAN_DAYS, SPAN_DAYS))
            .alias("near_promo"),
            (col("date") > first_day).alias("has_past"),
            floor(log2(pre_period_sum("purchases") + 1)).alias("count_band"),
            floor(log1p(F.abs(pre_period_sum("spend")))).alias("spend_band"),
            post_period_spend.alias("spend_after"),
            (post_period_spend - pre_period_sum("spend")).alias("change"),
        )
    )


def _explode_strata(purchase_days: DataFrame) -> DataFrame:
    """Explode each purchase day with a non-null change into one row per stratification level."""
    labels = [
        concat_ws("|", *[col(c).cast("string") for c in columns]) for columns in _STRATA
    ]
    strata = posexplode(array(*labels)).alias(*_STRATUM_KEY)
    return purchase_days.filter("change IS NOT NULL").select("*", strata)


def _compute_control_baselines(treated: DataFrame, controls: DataFrame) -> DataFrame:
    """Compute the mean change per code and stratum among controls who never used the code.

    Sums are aggregated once per stratum, then the contribution of each code's users is subtracted.
    """
    change = col("change")
    sums = count("*"), F.sum(change), F.sum(change**2)
    moments = struct(
        *[value.alias(name) for value, name in zip(sums, _MOMENT_COLUMNS, strict=True)]
    )
    stratum_moments = controls.groupBy(*_STRATUM_KEY).agg(moments.alias("everyone"))
    excluded = treated.select(_PROMO_CODE_COLUMN, "user_id").join(controls, "user_id")
    excluded = excluded.groupBy(_PROMO_CODE_COLUMN, *_STRATUM_KEY).agg(
        moments.alias("own")
    )
    treated_strata = (
        _explode_strata(treated).select(_PROMO_CODE_COLUMN, *_STRATUM_KEY).distinct()
    )
    net_moments = [
        f"everyone.{name} - coalesce(own.{name}, 0) AS {name}"
        for name in _MOMENT_COLUMNS
    ]
    variance = (
        "try_divide(abs(squares - total * total / controls), controls * (controls - 1))"
    )
    return (
        lookup_join(
            treated_strata.join(excluded, [_PROMO_CODE_COLUMN, *_STRATUM_KEY], "left"),
            stratum_moments,
            _STRATUM_KEY,
            "inner",
        )
        .selectExpr(_PROMO_CODE_COLUMN, *_STRATUM_KEY, *net_moments)
        .filter("controls > 0")
        .withColumns(
            {"baseline": expr("total / controls"), "mean_variance": expr(variance)}
        )
    )


def _estimate_treatment_effects(treated: DataFrame, controls: DataFrame) -> DataFrame:
    """Estimate each code's effect as its users' mean ``change`` minus their control baselines.

    All treated users in a stratum share the baseline's sampling error, so it does not average out
    and contributes a separate term to the standard error.
    """
    candidates = lookup_join(
        _explode_strata(treated),
        _compute_control_baselines(treated, controls),
        [_PROMO_CODE_COLUMN, *_STRATUM_KEY],
        "inner",
    )
    precedence = [f"least(controls, {MIN_CONTROLS})", "-width"]
    effect = col("change") - col("baseline")
    per_stratum = (
        latest_by_key(candidates, [_PROMO_CODE_COLUMN, "user_id"], precedence)
        .groupBy(_PROMO_CODE_COLUMN, *_STRATUM_KEY)
        .agg(
            count("*").alias("matched"),
            F.sum("spend_after").alias("spend"),
            F.sum(effect).alias("effect"),
            F.sum(effect**2).alias("effect_squared"),
            (F.max("mean_variance") * count("*") ** 2).alias("shared_variance"),
        )
    )
    matched_count = F.sum("matched")
    total_effect = F.sum("effect")
    effect_variance = try_divide(
        F.abs(F.sum("effect_squared") - total_effect**2 / matched_count),
        matched_count - 1,
    )
    total_variance = effect_variance * matched_count + F.sum("shared_variance")
    return per_stratum.groupBy(_PROMO_CODE_COLUMN).agg(
        matched_count.alias("matched_users"),
        F.sum(expr("if(width = 0, matched, 0)")).alias("closely_matched_users"),
        (F.sum("spend") / matched_count).alias("spend_per_user_tgrk"),
        (total_effect / matched_count).alias("uplift_per_user_tgrk"),
        (sqrt(total_variance) / matched_count).alias("standard_error_tgrk"),
    )


def estimate_uplift(
    transactions: DataFrame, promo_codes: DataFrame, rates: DataFrame
) -> DataFrame:
    """Estimate per-user and total uplift in the base currency for each code in ``promo_codes``.

    Controls are averaged per stratum, which avoids pairwise matching. Users whose first use is on
    the last date cannot be matched yet; the total extrapolates the average uplift to them.
    """
    purchases = transactions.filter(rules.is_purchase() & rules.has_created_at())
    purchase_totals = materialize(
        with_closing_rate(purchases.withColumn("date", rules.created_date()), rates)
        .groupBy("user_id", "date", _PROMO_CODE_COLUMN)
        .agg(
            count("*").alias("purchases"),
            F.sum(to_base_currency("amount")).alias("spend"),
        )
    )
    purchase_days = materialize(_build_user_purchase_days(purchase_totals))
    redemptions = purchase_totals.filter(rules.has_promo()).groupBy(
        _PROMO_CODE_COLUMN, "user_id"
    )
    treated = materialize(
        lookup_join(
            redemptions.agg(F.min("date").alias("date")),
            purchase_days,
            ["user_id", "date"],
        )
    )
    return (
        deduplicate_promos(promo_codes)
        .select(_PROMO_CODE_COLUMN, "code")
        .join(
            treated.groupBy(_PROMO_CODE_COLUMN).agg(count("*").alias("treated_users")),
            _PROMO_CODE_COLUMN,
            "left",
        )
        .join(
            _estimate_treatment_effects(
                treated, _explode_strata(purchase_days.filter("NOT near_promo"))
            ),
            _PROMO_CODE_COLUMN,
            "left",
        )
        .fillna(0, ["treated_users", "matched_users", "closely_matched_users"])
        .withColumn(
            "total_uplift_tgrk", col("uplift_per_user_tgrk") * col("treated_users")
        )
    )


def promo_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report incremental spend in the week after a code's first use, versus matched controls."""
    data = open_dataset(spark, data_dir)
    return estimate_uplift(data.clean, data.promo_codes, data.rates)
