"""Analyses over the current values (one row per key).

Calendar neighbours are found with range frames over the running quarter
number (``year * 4 + quarter - 1``) or the year, so absent quarters are gaps,
not neighbours.  Windows are partitioned by series: after deduplication a
series holds at most one row per calendar period, so a partition stays small
even for the busiest series.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from serieslake.functions.text import exact_decimal, exact_mean, exact_sum, percent_change
from serieslake.operators.calendar import (ANNUAL, PERIODS, QUARTERS, index_to_period,
                                           index_to_year, quarter_index)
from serieslake.operators.latest import latest_per_key
from serieslake.plans.registry import REGISTRY_CURRENT_UPSERT_SQL as _REG_SQL
from serieslake.plans.registry import REGISTRY_LABEL_HISTORY_SQL as _LABEL_SQL
from serieslake.plans.revisions import CURRENT_VALUES_UPSERT_SQL as _CUR_SQL

KEY = ["series_id", "year", "period"]


def _quarterly(current: DataFrame) -> DataFrame:
    return (current.filter(F.col("period").isin(*QUARTERS))
            .withColumn("_q", quarter_index("year", "period")))


def _annual(current: DataFrame, non_null: bool = False) -> DataFrame:
    out = current.filter(F.col("period") == ANNUAL)
    return out.filter(F.col("value").isNotNull()) if non_null else out


def series_coverage(current: DataFrame) -> DataFrame:
    """Per series: year span, quarterly and annual key counts, missing quarters, NULL values."""
    out = current.groupBy("series_id").agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.count_if(F.col("period").isin(*QUARTERS)).alias("quarter_keys"),
        F.count_if(F.col("period") == ANNUAL).alias("annual_keys"),
        F.count_if(F.col("value").isNull()).alias("null_values"))
    expected = F.lit(4) * (F.col("last_year").cast("long") - F.col("first_year") + 1)
    return out.select("series_id", "first_year", "last_year", "quarter_keys", "annual_keys",
                      expected.alias("expected_quarters"),
                      (expected - F.col("quarter_keys")).alias("missing_quarters"),
                      "null_values")


def quarter_over_quarter_change(current: DataFrame) -> DataFrame:
    """Percent change of each quarterly value from the calendar quarter before it."""
    w = Window.partitionBy("series_id").orderBy("_q").rangeBetween(-1, -1)
    q = _quarterly(current).withColumn("previous_value", F.first("value").over(w))
    return q.select(*KEY, "value", "previous_value",
                    percent_change("value", "previous_value").alias("pct_change"))


def year_over_year_change(current: DataFrame) -> DataFrame:
    """Percent change of each value from the same period one year earlier."""
    w = Window.partitionBy("series_id", "period").orderBy("year").rangeBetween(-1, -1)
    q = (current.filter(F.col("period").isin(*PERIODS))
         .withColumn("previous_value", F.first("value").over(w)))
    return q.select(*KEY, "value", "previous_value",
                    percent_change("value", "previous_value").alias("pct_change"))


def rolling_four_quarter_mean(current: DataFrame) -> DataFrame:
    """Mean over each quarter and the three calendar quarters before it."""
    w = Window.partitionBy("series_id").orderBy("_q").rangeBetween(-3, 0)
    q = _quarterly(current)
    return q.select(*KEY, exact_mean("value", w).alias("rolling_mean"),
                    F.count("value").over(w).cast("int").alias("quarters_used"))


def rebase_index_to_year(current: DataFrame, base_year: int = 2017) -> DataFrame:
    """Quarterly values as an index equal to 100 on average in ``base_year``."""
    w = Window.partitionBy("series_id")
    q = (current.filter(F.col("period").isin(*QUARTERS))
         .withColumn("base_mean",
                     exact_mean(F.when(F.col("year") == base_year, F.col("value")), w)))
    rebased = F.when(F.col("base_mean") != 0,
                     F.lit(100.0) * F.col("value") / F.col("base_mean"))
    return (q.filter(F.col("base_mean").isNotNull())
            .select(*KEY, "value", "base_mean", rebased.alias("rebased_value")))


def annual_average_check(current: DataFrame, tol: float = 0.001) -> DataFrame:
    """Each published annual average against the mean of its four quarters.

    Numbers are compared as the decimals that were published, so a difference of exactly
    ``tol`` is consistent.  Values beyond 10**14 are compared as doubles.
    """
    quarter = F.when(F.col("period").isin(*QUARTERS), F.col("value"))
    annual = F.max(F.when(F.col("period") == ANNUAL, F.col("value")))
    complete = F.count(quarter) == 4
    # Four times the difference has no more decimals than the values.
    fourfold = exact_decimal("annual_value").try_cast("decimal(29,15)") * 4 - F.col("_sum").try_cast("decimal(33,15)")
    out = (current.filter(F.col("period").isin(*PERIODS))
           .groupBy("series_id", "year").agg(
               F.count_if(F.col("period") == ANNUAL).alias("_annual_keys"), annual.alias("annual_value"),
               F.when(complete, exact_sum(quarter)).alias("_sum"),
               F.when(complete, exact_mean(quarter)).alias("quarter_mean"))
           .filter(F.col("_annual_keys") > 0)
           .withColumn("_fourfold", fourfold))
    rounded = F.col("annual_value") - F.col("quarter_mean")
    return out.select(
        "series_id", "year", "annual_value", "quarter_mean",
        F.coalesce(F.col("_fourfold").cast("double") / 4, rounded).alias("difference"),
        F.coalesce(F.abs("_fourfold") <= F.lit(4 * Decimal(str(tol))), F.abs(rounded) <= tol).alias("consistent"))


def pivot_quarters(current: DataFrame) -> DataFrame:
    """One wide row per series-year with its four quarters and annual value."""
    names = {"Q01": "q1", "Q02": "q2", "Q03": "q3", "Q04": "q4", "Q05": "annual"}
    wide = (current.filter(F.col("period").isin(*PERIODS))
            .groupBy("series_id", "year").pivot("period", PERIODS).agg(F.first("value")))
    return wide.select("series_id", "year",
                       *[F.col(p).cast("double").alias(n) for p, n in names.items()])


def sector_measure_rollup(current: DataFrame, registry_current: DataFrame,
                          duration_code: str = "1") -> DataFrame:
    """Mean current annual value of index series at four grouping levels.

    Level 0 groups by (sector_code, measure_code, year), 1 by (sector_code, year),
    2 by year and 3 is the grand total; a real NULL code stays its own group.
    """
    reg = registry_current.filter(F.col("duration_code") == duration_code).select(
        "series_id", "sector_code", "measure_code")
    vals = _annual(current, non_null=True).select("series_id", "year", "value")
    joined = vals.join(reg, "series_id", "inner")
    out = joined.rollup("year", "sector_code", "measure_code").agg(
        exact_mean("value").cast("double").alias("mean_value"),
        F.count(F.lit(1)).alias("key_count"),
        F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1)
             .when(F.col("_gid") == 3, 2).otherwise(3))
    return out.select(level.cast("int").alias("grouping_level"), "sector_code", "measure_code",
                      "year", "mean_value", "key_count")


def sector_year_ranking(rollup: DataFrame) -> DataFrame:
    """Dense rank of sectors within each year by mean annual value, largest first."""
    lvl = rollup.filter((F.col("grouping_level") == 1) & F.col("sector_code").isNotNull())
    w = Window.partitionBy("year").orderBy(F.col("mean_value").desc())
    return lvl.select("year", "sector_code", "mean_value", "key_count",
                      F.dense_rank().over(w).cast("int").alias("sector_rank"))


def longest_growth_streak(current: DataFrame) -> DataFrame:
    """Per series, the longest run of consecutive quarters that each rose; latest on ties."""
    q = _quarterly(current)
    prev = Window.partitionBy("series_id").orderBy("_q").rangeBetween(-1, -1)
    q = q.withColumn("_prev", F.first("value").over(prev))
    # Quarters that did not rise stay, as a run of length 0, so that every series has a row.
    rise = F.when(F.col("value") > F.col("_prev"), F.col("_q"))
    order = Window.partitionBy("series_id").orderBy("_q").rowsBetween(Window.unboundedPreceding, 0)
    runs = (q.withColumn("_rise", rise)
            .withColumn("_grp", F.col("_rise") - F.count("_rise").over(order))
            .groupBy("series_id", "_grp")
            .agg(F.count("_rise").alias("_len"), F.max("_rise").alias("_end")))
    best = runs.groupBy("series_id").agg(F.max(F.struct("_len", "_end")).alias("_b"))
    return (best.select("series_id",
                    F.col("_b._len").cast("int").alias("streak_quarters"),
                    index_to_year("_b._end").alias("streak_end_year"),
                    F.when(F.col("_b._end").isNotNull(), index_to_period("_b._end"))
                    .alias("streak_end_period")))


def missing_quarters(current: DataFrame) -> DataFrame:
    """Per series and year inside the series' quarterly span, the absent quarters."""
    q = current.filter(F.col("period").isin(*QUARTERS))
    present = q.groupBy("series_id", "year").agg(F.collect_set("period").alias("_present"))
    span = q.groupBy("series_id").agg(F.min("year").alias("_lo"), F.max("year").alias("_hi"))
    years = span.select("series_id", F.explode(F.sequence("_lo", "_hi")).alias("year"))
    all_q = F.array(*[F.lit(p) for p in QUARTERS])
    out = (years.join(present, ["series_id", "year"], "left")
           .withColumn("missing", F.array_sort(F.array_except(
               all_q, F.coalesce(F.col("_present"), F.array().cast("array<string>"))))))
    return (out.filter(F.size("missing") > 0)
            .select("series_id", "year", "missing",
                    (F.lit(4) - F.size("missing")).cast("int").alias("present_count")))


def registry_span_mismatch(registry_current: DataFrame, current: DataFrame) -> DataFrame:
    """Series whose registered begin or end differs from the observed quarterly span."""
    from serieslake.functions.text import parse_int
    q = current.filter(F.col("period").isin(*QUARTERS))
    obs = q.groupBy("series_id").agg(F.min(F.struct("year", "period")).alias("_f"),
                                     F.max(F.struct("year", "period")).alias("_l"))
    reg = registry_current.select("series_id",
                                  parse_int("begin_year").alias("registered_begin_year"),
                                  F.col("begin_period").alias("registered_begin_period"),
                                  parse_int("end_year").alias("registered_end_year"),
                                  F.col("end_period").alias("registered_end_period"))
    j = reg.join(obs, "series_id", "inner").select(
        "series_id", "registered_begin_year", "registered_begin_period",
        F.col("_f.year").alias("observed_first_year"),
        F.col("_f.period").alias("observed_first_period"),
        "registered_end_year", "registered_end_period",
        F.col("_l.year").alias("observed_last_year"),
        F.col("_l.period").alias("observed_last_period"))
    begin_same = ((F.col("registered_begin_year") == F.col("observed_first_year"))
                  & (F.col("registered_begin_period") == F.col("observed_first_period")))
    end_same = ((F.col("registered_end_year") == F.col("observed_last_year"))
                & (F.col("registered_end_period") == F.col("observed_last_period")))
    j = (j.withColumn("begin_differs", ~F.coalesce(begin_same, F.lit(False)))
         .withColumn("end_differs", ~F.coalesce(end_same, F.lit(False))))
    return j.filter(F.col("begin_differs") | F.col("end_differs"))


def seasonal_pair_ratio(registry_current: DataFrame, current: DataFrame) -> DataFrame:
    """Unadjusted over adjusted value for series differing only in seasonal adjustment."""
    codes = ["sector_code", "class_code", "measure_code", "duration_code"]
    reg = registry_current.filter(
        F.col("sector_code").isNotNull() & F.col("class_code").isNotNull()
        & F.col("measure_code").isNotNull() & F.col("duration_code").isNotNull())
    adj = reg.filter(F.col("seasonal") == "S").select(
        F.col("series_id").alias("adjusted_series_id"), *codes)
    unadj = reg.filter(F.col("seasonal") == "U").select(
        F.col("series_id").alias("unadjusted_series_id"), *codes)
    pairs = adj.join(unadj, codes, "inner").select("adjusted_series_id", "unadjusted_series_id")
    q = current.filter(F.col("period").isin(*QUARTERS) & F.col("value").isNotNull())
    a = q.select(F.col("series_id").alias("adjusted_series_id"), "year", "period",
                 F.col("value").alias("adjusted_value")).filter(F.col("adjusted_value") != 0)
    u = q.select(F.col("series_id").alias("unadjusted_series_id"), "year", "period",
                 F.col("value").alias("unadjusted_value"))
    return (pairs.join(a, "adjusted_series_id")
            .join(u, ["unadjusted_series_id", "year", "period"])
            .select("adjusted_series_id", "unadjusted_series_id", "year", "period",
                    "adjusted_value", "unadjusted_value",
                    (F.col("unadjusted_value") / F.col("adjusted_value")).alias("ratio")))


def zscore_outliers(current: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Quarterly values more than ``threshold`` sample deviations from their series mean."""
    q = current.filter(F.col("period").isin(*QUARTERS) & F.col("value").isNotNull())
    w = Window.partitionBy("series_id")
    q = (q.withColumn("series_mean", F.avg("value").over(w))
         .withColumn("series_stddev", F.stddev_samp("value").over(w))
         .withColumn("_n", F.count(F.lit(1)).over(w)))
    q = q.filter((F.col("_n") >= 3) & (F.col("series_stddev") > 0))
    z = (F.col("value") - F.col("series_mean")) / F.col("series_stddev")
    return (q.filter(F.abs(F.col("value") - F.col("series_mean"))
                     > F.lit(threshold) * F.col("series_stddev"))
            .select(*KEY, "value", "series_mean", "series_stddev", z.alias("z")))


def top_growth_series(current: DataFrame, from_year: int = 2015, to_year: int = 2025,
                      k: int = 20) -> DataFrame:
    """The ``k`` series whose annual value grew most between two years (a top-k report)."""
    a = _annual(current).filter(F.col("year").isin(from_year, to_year))
    per = a.groupBy("series_id").agg(
        F.max(F.when(F.col("year") == from_year, F.col("value"))).alias("from_value"),
        F.max(F.when(F.col("year") == to_year, F.col("value"))).alias("to_value"))
    eligible = per.filter(F.col("from_value").isNotNull() & F.col("to_value").isNotNull()
                          & (F.col("from_value") > 0))
    growth = F.lit(100.0) * (F.col("to_value") / F.col("from_value") - F.lit(1.0))
    top = (eligible.withColumn("growth_pct", growth)
           .orderBy(F.col("growth_pct").desc(), F.col("series_id").asc()).limit(k))
    w = Window.orderBy(F.col("growth_pct").desc(), F.col("series_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "series_id",
                      "from_value", "to_value", "growth_pct")


def series_linear_trend(current: DataFrame) -> DataFrame:
    """Least-squares line of annual value against year per series, with R squared."""
    a = _annual(current, non_null=True).withColumn("_x", F.col("year").cast("double"))
    out = a.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("n_years"),
        F.regr_slope("value", "_x").alias("_slope"),
        F.regr_intercept("value", "_x").alias("_intercept"),
        F.corr("value", "_x").alias("_r"),
        F.min("value").alias("_lo"), F.max("value").alias("_hi"))
    return out.select(
        "series_id", "n_years",
        F.when(F.col("n_years") >= 2, F.col("_slope")).alias("slope"),
        F.when(F.col("n_years") >= 2, F.col("_intercept")).alias("intercept"),
        F.when((F.col("n_years") >= 3) & (F.col("_lo") != F.col("_hi")),
               F.col("_r") * F.col("_r")).alias("r_squared"))


def forecast_annual_value(current: DataFrame, horizon: int = 1,
                          half_life: float = 3.0) -> DataFrame:
    """Forecast each series' annual value ``horizon`` years past its last annual value.

    The method is a least-squares line through all of the series' annual values, each
    counting half as much as one ``half_life`` years later.  A series with one value
    falls back to that value (naive).  The fit is an aggregate per series, so no series
    history leaves Spark.
    """
    a = _annual(current, non_null=True).select("series_id", "year", "value")
    last = a.groupBy("series_id").agg(F.max(F.struct("year", "value")).alias("_last"))
    # Years count from the last one, which keeps the sums small.
    rows = a.join(last, "series_id").withColumn("_x", (F.col("year") - F.col("_last.year")).cast("double"))
    w, x, y = F.pow(F.lit(2.0), F.col("_x") / half_life), F.col("_x"), F.col("value")
    fit = rows.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("n_years"), F.first("_last").alias("_last"),
        F.sum(w).alias("_w"), (F.sum(w * x) / F.sum(w)).alias("_mx"),
        (F.sum(w * y) / F.sum(w)).alias("_my"), F.sum(w * x * x).alias("_xx"),
        F.sum(w * x * y).alias("_xy"))
    spread = F.col("_xx") - F.col("_w") * F.col("_mx") * F.col("_mx")
    slope = (F.col("_xy") - F.col("_w") * F.col("_mx") * F.col("_my")) / F.nullif(spread, F.lit(0.0))
    trend = F.col("_my") + slope * (F.lit(float(horizon)) - F.col("_mx"))
    use_trend = (F.col("n_years") >= 2) & trend.isNotNull()
    return fit.select(
        "series_id", F.col("_last.year").alias("last_year"),
        F.col("_last.value").alias("last_value"),
        (F.col("_last.year") + F.lit(horizon)).cast("int").alias("forecast_year"),
        F.when(use_trend, trend).otherwise(F.col("_last.value")).alias("forecast_value"),
        F.when(use_trend, F.lit("linear_trend")).otherwise(F.lit("naive")).alias("method"),
        "n_years")


def forecast_backtest(current: DataFrame, half_life: float = 3.0) -> DataFrame:
    """Every annual value beside its forecast from the earlier years of its series alone.

    The forecast is that of ``forecast_annual_value``: a line through the earlier values, each
    counting half as much as one ``half_life`` years later.  One window pass keeps the sums
    that the line follows from.  Years count from the first of the series, which no later year can
    change; where gaps of thousands of years leave no finite line, the last value is taken.
    """
    series = Window.partitionBy("series_id").orderBy("year")
    earlier = series.rowsBetween(Window.unboundedPreceding, -1)
    rows = _annual(current, non_null=True).select("series_id", "year", "value").withColumn(
        "_x", (F.col("year").cast("long") - F.first("year").over(series)).cast("double"))
    w = F.pow(F.lit(2.0), F.col("_x") / half_life)
    sums = {"_w": w, "_wx": w * F.col("_x"), "_wy": w * F.col("value"), "_wxx": w * F.col("_x") * F.col("_x"),
            "_wxy": w * F.col("_x") * F.col("value")}
    rows = rows.select("series_id", "year", F.col("value").alias("actual"), "_x",
                       F.count(F.lit(1)).over(earlier).alias("history_years"),
                       F.last("value").over(earlier).alias("naive_forecast"),
                       *[F.sum(c).over(earlier).alias(name) for name, c in sums.items()]).filter("history_years > 0")
    mean_x, mean_y = F.col("_wx") / F.col("_w"), F.col("_wy") / F.col("_w")
    slope = (F.col("_wxy") / F.col("_w") - mean_x * mean_y) / F.nullif(F.col("_wxx") / F.col("_w") - mean_x * mean_x, F.lit(0.0))
    line = mean_y + slope * (F.col("_x") - mean_x)
    usable = (F.col("history_years") > 1) & (F.abs(line) < float("inf"))
    forecast = F.when(usable, line).otherwise(F.col("naive_forecast"))
    return rows.select("series_id", "year", "history_years", "actual", "naive_forecast", forecast.alias("forecast"),
                       (forecast - F.col("actual")).alias("error"),
                       (F.col("naive_forecast") - F.col("actual")).alias("naive_error"))


def latest_figures(current: DataFrame, label_history: DataFrame, unknown: str = "Unknown series") -> DataFrame:
    """Each series' newest quarterly figure, with its latest label and its changes on the quarter and year before."""
    order = Window.partitionBy("series_id").orderBy("_q")
    ago = lambda quarters: F.first("value").over(order.rangeBetween(-quarters, -quarters))
    figures = _quarterly(current).withColumns({
        "quarter_change_pct": percent_change("value", ago(1)), "year_change_pct": percent_change("value", ago(4)),
        "is_preliminary": F.coalesce(F.col("footnote_codes").contains("P"), F.lit(False))})
    carried = ["year", "period", "value", "quarter_change_pct", "year_change_pct", "is_preliminary", "published_at"]
    newest = latest_per_key(figures.filter(F.col("value").isNotNull()), ["series_id"], ["_q"], carried)
    labels = latest_per_key(label_history, ["series_id"], ["effective_from"], ["series_label"])
    return newest.join(labels, "series_id", "left").select(
        "series_id", F.coalesce("series_label", F.lit(unknown)).alias("series_label"), *carried)


def seasonal_factors(current: DataFrame) -> DataFrame:
    """Per series and quarter, the mean ratio of the quarterly value to the same year's annual average."""
    annual = F.max(F.when(F.col("period") == ANNUAL, F.col("value"))).over(Window.partitionBy("series_id", "year"))
    ratio = F.col("value") / F.nullif(F.col("_annual"), F.lit(0.0))
    rows = current.withColumn("_annual", annual).filter(F.col("period").isin(*QUARTERS))
    return rows.withColumn("_ratio", ratio).filter(F.col("_ratio").isNotNull()).groupBy("series_id", "period").agg(
        F.avg("_ratio").alias("seasonal_factor"), F.count(F.lit(1)).alias("years"))


def fill_missing_quarters(current: DataFrame, max_gap: int = 4) -> DataFrame:
    """Quarterly values, with gaps of at most ``max_gap`` quarters filled on a straight line."""
    order = Window.partitionBy("series_id").orderBy("_q")
    rows = _quarterly(current).filter(F.col("value").isNotNull()).select(
        "series_id", "_q", "value", F.lead(F.struct("_q", "value")).over(order).alias("_next"))
    steps = F.col("_next._q") - F.col("_q")
    last = F.when(steps <= max_gap + 1, steps - 1).otherwise(0)
    rows = rows.select("series_id", "_q", "value", "_next", steps.alias("_steps"),
                       F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce(last, F.lit(0)))).alias("_at"))
    on_line = F.col("value") + (F.col("_next.value") - F.col("value")) * F.col("_at") / F.col("_steps")
    return rows.select("series_id", index_to_year(F.col("_q") + F.col("_at")).alias("year"),
                       index_to_period(F.col("_q") + F.col("_at")).alias("period"),
                       F.when(F.col("_at") == 0, F.col("value")).otherwise(on_line).alias("value"),
                       (F.col("_at") > 0).alias("is_filled"))


def downturn_episodes(current: DataFrame) -> DataFrame:
    """Every run of quarters below an earlier value of their series, with its peak, trough and recovery.

    A quarter that isn't down starts a new stretch.  It is the peak of the down quarters after it,
    and the recovery of those before it.
    """
    order = Window.partitionBy("series_id").orderBy("_q")
    earlier = F.max("value").over(order.rowsBetween(Window.unboundedPreceding, -1))
    rows = _quarterly(current).filter(F.col("value").isNotNull()).withColumn(
        "_down", F.coalesce(F.col("value") < earlier, F.lit(False)))
    rows = rows.withColumn("_stretch", F.count_if(~F.col("_down")).over(order))
    place = F.struct("year", "period", "value")
    stretches = rows.groupBy("series_id", "_stretch").agg(
        F.max(F.when(~F.col("_down"), place)).alias("peak"),
        F.min(F.when(F.col("_down"), F.struct("value", "_q", "year", "period"))).alias("trough"),
        F.count_if("_down").alias("quarters_down"))
    recovery = F.lead("peak").over(Window.partitionBy("series_id").orderBy("_stretch"))
    peak = F.col("peak.value")
    return stretches.withColumn("recovery", recovery).filter("quarters_down > 0").select(
        "series_id", *[F.col(f"{at}.{c}").alias(f"{at}_{c}") for at, columns in (
            ("peak", ("year", "period", "value")), ("trough", ("year", "period", "value")), ("recovery", ("year", "period")))
            for c in columns],
        "quarters_down", F.when(peak > 0, 100 * (F.col("trough.value") / peak - 1)).alias("depth_pct"))


# --- reference SQL (DuckDB dialect, over the raw tables) ---------------------------------------

_Q = "('Q01', 'Q02', 'Q03', 'Q04')"
# Current quarterly keys with their running quarter number.
_QUARTERLY = f"""
SELECT *, year * 4 + CAST(substr(period, 2) AS INTEGER) - 1 AS qi
FROM ({_CUR_SQL}) c WHERE period IN {_Q}
"""
_PCT = "CASE WHEN b.value <> 0 THEN 100.0 * (a.value / b.value - 1) END"


def _dec(col: str) -> str:
    """A double as the exact decimal of its shortest text."""
    return f"CAST(CAST({col} AS VARCHAR) AS DECIMAL(38, 15))"

SERIES_COVERAGE_SQL = f"""
SELECT series_id, min(year) AS first_year, max(year) AS last_year,
       count(*) FILTER (WHERE period IN {_Q}) AS quarter_keys,
       count(*) FILTER (WHERE period = 'Q05') AS annual_keys,
       CAST(4 * (max(year) - min(year) + 1) AS BIGINT) AS expected_quarters,
       CAST(4 * (max(year) - min(year) + 1) - count(*) FILTER (WHERE period IN {_Q}) AS BIGINT)
         AS missing_quarters,
       count(*) FILTER (WHERE value IS NULL) AS null_values
FROM ({_CUR_SQL}) c GROUP BY series_id
"""

QUARTER_OVER_QUARTER_CHANGE_SQL = f"""
WITH q AS ({_QUARTERLY})
SELECT a.series_id, a.year, a.period, a.value, b.value AS previous_value, {_PCT} AS pct_change
FROM q a LEFT JOIN q b ON b.series_id = a.series_id AND b.qi = a.qi - 1
"""

YEAR_OVER_YEAR_CHANGE_SQL = f"""
WITH c AS (SELECT * FROM ({_CUR_SQL}) x WHERE period IN ('Q01', 'Q02', 'Q03', 'Q04', 'Q05'))
SELECT a.series_id, a.year, a.period, a.value, b.value AS previous_value, {_PCT} AS pct_change
FROM c a LEFT JOIN c b
  ON b.series_id = a.series_id AND b.period = a.period AND b.year = a.year - 1
"""

ROLLING_FOUR_QUARTER_MEAN_SQL = f"""
WITH q AS ({_QUARTERLY})
SELECT a.series_id, a.year, a.period, CAST(avg({_dec("b.value")}) AS DOUBLE) AS rolling_mean,
       CAST(count(b.value) AS INTEGER) AS quarters_used
FROM q a JOIN q b ON b.series_id = a.series_id AND b.qi BETWEEN a.qi - 3 AND a.qi
GROUP BY a.series_id, a.year, a.period
"""

REBASE_INDEX_TO_YEAR_SQL = f"""
WITH q AS ({_QUARTERLY}),
base AS (SELECT series_id, CAST(avg({_dec("value")}) AS DOUBLE) AS base_mean
         FROM q WHERE year = 2017 GROUP BY series_id)
SELECT q.series_id, q.year, q.period, q.value, base.base_mean,
       CASE WHEN base.base_mean <> 0 THEN 100.0 * q.value / base.base_mean END AS rebased_value
FROM q JOIN base ON base.series_id = q.series_id
WHERE base.base_mean IS NOT NULL
"""

ANNUAL_AVERAGE_CHECK_SQL = f"""
WITH c AS ({_CUR_SQL}),
qm AS (SELECT series_id, year, CASE WHEN count(value) = 4 THEN sum({_dec("value")}) END AS total
       FROM c WHERE period IN {_Q} GROUP BY series_id, year),
d AS (SELECT a.series_id, a.year, a.value AS annual_value, qm.total,
             {_dec("a.value")} + {_dec("a.value")} + {_dec("a.value")} + {_dec("a.value")} - qm.total AS fourfold
      FROM c a LEFT JOIN qm ON qm.series_id = a.series_id AND qm.year = a.year
      WHERE a.period = 'Q05')
SELECT series_id, year, annual_value, CAST(total AS DOUBLE) / 4 AS quarter_mean,
       CAST(fourfold AS DOUBLE) / 4 AS difference, abs(fourfold) <= 0.004 AS consistent
FROM d
"""

PIVOT_QUARTERS_SQL = f"""
SELECT series_id, year,
       max(value) FILTER (WHERE period = 'Q01') AS q1, max(value) FILTER (WHERE period = 'Q02') AS q2,
       max(value) FILTER (WHERE period = 'Q03') AS q3, max(value) FILTER (WHERE period = 'Q04') AS q4,
       max(value) FILTER (WHERE period = 'Q05') AS annual
FROM ({_CUR_SQL}) c WHERE period IN ('Q01', 'Q02', 'Q03', 'Q04', 'Q05')
GROUP BY series_id, year
"""

SECTOR_MEASURE_ROLLUP_SQL = f"""
WITH v AS (
  SELECT c.series_id, c.year, c.value, r.sector_code, r.measure_code
  FROM ({_CUR_SQL}) c JOIN ({_REG_SQL}) r ON r.series_id = c.series_id
  WHERE c.period = 'Q05' AND c.value IS NOT NULL AND r.duration_code = '1')
SELECT CAST(CASE grouping_id(year, sector_code, measure_code) WHEN 0 THEN 0 WHEN 1 THEN 1
                 WHEN 3 THEN 2 ELSE 3 END AS INTEGER) AS grouping_level,
       sector_code, measure_code, year, CAST(avg({_dec("value")}) AS DOUBLE) AS mean_value,
       count(*) AS key_count
FROM v GROUP BY ROLLUP (year, sector_code, measure_code)
"""

SECTOR_YEAR_RANKING_SQL = f"""
SELECT year, sector_code, mean_value, key_count,
       CAST(dense_rank() OVER (PARTITION BY year ORDER BY mean_value DESC) AS INTEGER)
         AS sector_rank
FROM ({SECTOR_MEASURE_ROLLUP_SQL}) r
WHERE grouping_level = 1 AND sector_code IS NOT NULL
"""

LONGEST_GROWTH_STREAK_SQL = f"""
WITH q AS ({_QUARTERLY}),
rises AS (SELECT a.series_id, a.qi FROM q a JOIN q b ON b.series_id = a.series_id
          AND b.qi = a.qi - 1 WHERE a.value > b.value),
g AS (SELECT series_id, qi, qi - row_number() OVER (PARTITION BY series_id ORDER BY qi) AS grp
      FROM rises),
runs AS (SELECT series_id, count(*) AS len, max(qi) AS endq FROM g GROUP BY series_id, grp),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY series_id
                                                     ORDER BY len DESC, endq DESC) AS rn
                        FROM runs) t WHERE rn = 1)
SELECT s.series_id, CAST(coalesce(b.len, 0) AS INTEGER) AS streak_quarters,
       CAST(floor(b.endq / 4) AS INTEGER) AS streak_end_year,
       CASE WHEN b.endq IS NOT NULL THEN 'Q0' || CAST(b.endq % 4 + 1 AS VARCHAR) END
         AS streak_end_period
FROM (SELECT DISTINCT series_id FROM q) s LEFT JOIN best b ON b.series_id = s.series_id
"""

MISSING_QUARTERS_SQL = f"""
WITH q AS ({_QUARTERLY}),
span AS (SELECT series_id, min(year) AS lo, max(year) AS hi FROM q GROUP BY series_id),
yrs AS (SELECT series_id, unnest(generate_series(lo, hi)) AS year FROM span),
allq AS (SELECT y.series_id, y.year, p.period FROM yrs y,
         (VALUES ('Q01'), ('Q02'), ('Q03'), ('Q04')) p(period)),
miss AS (SELECT a.* FROM allq a LEFT JOIN q ON q.series_id = a.series_id AND q.year = a.year
         AND q.period = a.period WHERE q.series_id IS NULL)
SELECT series_id, CAST(year AS INTEGER) AS year, list_sort(list(period)) AS missing,
       CAST(4 - count(*) AS INTEGER) AS present_count
FROM miss GROUP BY series_id, year
"""

REGISTRY_SPAN_MISMATCH_SQL = f"""
WITH q AS ({_QUARTERLY}),
obs AS (SELECT series_id, min(qi) AS f, max(qi) AS l FROM q GROUP BY series_id),
reg AS (SELECT series_id,
          CASE WHEN regexp_full_match(begin_year, '[+-]?[0-9]+') THEN TRY_CAST(begin_year AS INTEGER) END AS rby,
          begin_period AS rbp,
          CASE WHEN regexp_full_match(end_year, '[+-]?[0-9]+') THEN TRY_CAST(end_year AS INTEGER) END AS rey,
          end_period AS rep
        FROM ({_REG_SQL}) r),
j AS (SELECT reg.*, CAST(floor(f / 4) AS INTEGER) AS ofy, 'Q0' || CAST(f % 4 + 1 AS VARCHAR) AS ofp,
             CAST(floor(l / 4) AS INTEGER) AS oly, 'Q0' || CAST(l % 4 + 1 AS VARCHAR) AS olp
      FROM reg JOIN obs ON obs.series_id = reg.series_id)
SELECT series_id, rby AS registered_begin_year, rbp AS registered_begin_period,
       ofy AS observed_first_year, ofp AS observed_first_period,
       rey AS registered_end_year, rep AS registered_end_period,
       oly AS observed_last_year, olp AS observed_last_period,
       NOT coalesce(rby = ofy AND rbp = ofp, false) AS begin_differs,
       NOT coalesce(rey = oly AND rep = olp, false) AS end_differs
FROM j
WHERE NOT coalesce(rby = ofy AND rbp = ofp, false) OR NOT coalesce(rey = oly AND rep = olp, false)
"""

SEASONAL_PAIR_RATIO_SQL = f"""
WITH reg AS (SELECT * FROM ({_REG_SQL}) r WHERE sector_code IS NOT NULL AND class_code IS NOT NULL
             AND measure_code IS NOT NULL AND duration_code IS NOT NULL),
pairs AS (SELECT a.series_id AS adj, u.series_id AS unadj FROM reg a JOIN reg u
          ON a.sector_code = u.sector_code AND a.class_code = u.class_code
          AND a.measure_code = u.measure_code AND a.duration_code = u.duration_code
          WHERE a.seasonal = 'S' AND u.seasonal = 'U'),
q AS ({_QUARTERLY})
SELECT p.adj AS adjusted_series_id, p.unadj AS unadjusted_series_id, a.year, a.period,
       a.value AS adjusted_value, u.value AS unadjusted_value, u.value / a.value AS ratio
FROM pairs p JOIN q a ON a.series_id = p.adj
JOIN q u ON u.series_id = p.unadj AND u.year = a.year AND u.period = a.period
WHERE a.value IS NOT NULL AND u.value IS NOT NULL AND a.value <> 0
"""

ZSCORE_OUTLIERS_SQL = f"""
WITH q AS (SELECT * FROM ({_QUARTERLY}) x WHERE value IS NOT NULL),
s AS (SELECT series_id, avg(value) AS m, stddev_samp(value) AS sd, count(*) AS n
      FROM q GROUP BY series_id)
SELECT q.series_id, q.year, q.period, q.value, s.m AS series_mean, s.sd AS series_stddev,
       (q.value - s.m) / s.sd AS z
FROM q JOIN s ON s.series_id = q.series_id
WHERE s.n >= 3 AND s.sd > 0 AND abs(q.value - s.m) > 3 * s.sd
"""

TOP_GROWTH_SERIES_SQL = f"""
WITH a AS (SELECT * FROM ({_CUR_SQL}) c WHERE period = 'Q05'),
g AS (SELECT f.series_id, f.value AS from_value, t.value AS to_value,
             100.0 * (t.value / f.value - 1) AS growth_pct
      FROM a f JOIN a t ON t.series_id = f.series_id
      WHERE f.year = 2015 AND t.year = 2025 AND f.value IS NOT NULL AND t.value IS NOT NULL
        AND f.value > 0)
SELECT CAST(row_number() OVER (ORDER BY growth_pct DESC, series_id ASC) AS INTEGER) AS rank,
       series_id, from_value, to_value, growth_pct
FROM g ORDER BY growth_pct DESC, series_id ASC LIMIT 20
"""

SERIES_LINEAR_TREND_SQL = f"""
SELECT series_id, count(*) AS n_years,
       CASE WHEN count(*) >= 2 THEN regr_slope(value, year) END AS slope,
       CASE WHEN count(*) >= 2 THEN regr_intercept(value, year) END AS intercept,
       CASE WHEN count(*) >= 3 AND min(value) <> max(value) THEN power(corr(value, year), 2) END
         AS r_squared
FROM ({_CUR_SQL}) c WHERE period = 'Q05' AND value IS NOT NULL
GROUP BY series_id
"""

LATEST_FIGURES_SQL = f"""
WITH q AS ({_QUARTERLY}),
top AS (SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY qi DESC) AS rn FROM q WHERE value IS NOT NULL),
lb AS (SELECT series_id, arg_max(series_label, effective_from) AS series_label FROM ({_LABEL_SQL}) h GROUP BY series_id)
SELECT a.series_id, coalesce(lb.series_label, 'Unknown series') AS series_label, a.year, a.period, a.value,
       {_PCT} AS quarter_change_pct, {_PCT.replace("b.", "y.")} AS year_change_pct,
       contains(coalesce(a.footnote_codes, ''), 'P') AS is_preliminary, a.published_at
FROM top a LEFT JOIN q b ON b.series_id = a.series_id AND b.qi = a.qi - 1
LEFT JOIN q y ON y.series_id = a.series_id AND y.qi = a.qi - 4
LEFT JOIN lb ON lb.series_id = a.series_id
WHERE a.rn = 1
"""

SEASONAL_FACTORS_SQL = f"""
WITH c AS ({_CUR_SQL})
SELECT q.series_id, q.period, avg(q.value / a.value) AS seasonal_factor, count(*) AS years
FROM c q JOIN c a ON a.series_id = q.series_id AND a.year = q.year AND a.period = 'Q05'
WHERE q.period IN {_Q} AND q.value IS NOT NULL AND a.value <> 0
GROUP BY q.series_id, q.period
"""

FILL_MISSING_QUARTERS_SQL = f"""
WITH v AS (SELECT series_id, qi, value, lead(qi) OVER w AS nq, lead(value) OVER w AS nv
           FROM ({_QUARTERLY}) q WHERE value IS NOT NULL WINDOW w AS (PARTITION BY series_id ORDER BY qi)),
f AS (SELECT *, unnest(generate_series(qi, CASE WHEN nq - qi <= 5 THEN nq - 1 ELSE qi END)) AS k FROM v)
SELECT series_id, CAST(k // 4 AS INTEGER) AS year, 'Q0' || (k % 4 + 1) AS period,
       CASE WHEN k = qi THEN value ELSE value + (nv - value) * (k - qi) / (nq - qi) END AS value, k > qi AS is_filled
FROM f
"""

DOWNTURN_EPISODES_SQL = f"""
WITH v AS (SELECT series_id, year, period, value, row_number() OVER w AS n,
                  coalesce(value < max(value) OVER (PARTITION BY series_id ORDER BY qi
                                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS down
           FROM ({_QUARTERLY}) q WHERE value IS NOT NULL WINDOW w AS (PARTITION BY series_id ORDER BY qi)),
r AS (SELECT d.series_id, (SELECT max(u.n) FROM v u WHERE u.series_id = d.series_id AND u.n < d.n AND NOT u.down) AS peak_n,
             count(*) AS quarters_down, min(d.value) AS trough_value, arg_min(d.n, (d.value, d.n)) AS trough_n
      FROM v d WHERE d.down GROUP BY ALL)
SELECT r.series_id, p.year AS peak_year, p.period AS peak_period, p.value AS peak_value,
       t.year AS trough_year, t.period AS trough_period, r.trough_value,
       u.year AS recovery_year, u.period AS recovery_period, r.quarters_down,
       CASE WHEN p.value > 0 THEN 100 * (r.trough_value / p.value - 1) END AS depth_pct
FROM r JOIN v p ON p.series_id = r.series_id AND p.n = r.peak_n
JOIN v t ON t.series_id = r.series_id AND t.n = r.trough_n
LEFT JOIN v u ON u.series_id = r.series_id AND u.n = r.peak_n + r.quarters_down + 1
"""
