"""Gold layer: the three analytical answers, each as DataFrame code and as Spark SQL.

* ``population_range_stats`` -- mean, sample deviation and count of one nation's
  population over an inclusive year range (always one row).
* ``series_best_year`` -- per series, the year with the largest sum of quarterly
  values, with its readable label.
* ``series_vs_population`` -- one series' value for one period per year beside
  that year's population.

The SQL forms take the same inputs and parameters and are used to check the
DataFrame forms (see ``parity_diff_gold``).  Sums that decide a ranking are
exact decimal sums, so the winner of a near tie never depends on addition order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from serieslake.functions.text import exact_decimal, exact_sum
from serieslake.operators.calendar import QUARTERS
from serieslake.operators.diff import surplus_rows
from serieslake.operators.joins import broadcast_if_bounded
from serieslake.operators.ranking import top_per_group
from serieslake.plans.population import CLEAN_POPULATION_SQL
from serieslake.plans.revisions import RELEASE_VALUES_SQL
from serieslake.plans.silver import CLEAN_LINES_SQL, DESCRIBE_SERIES_SQL
from serieslake.session import shared_dir

UNKNOWN_SERIES = "Unknown series"


# --- population_range_stats -------------------------------------------------

def population_range_stats(population: DataFrame, nation: str = "United States",
                           first_year: int = 2013, last_year: int = 2018) -> DataFrame:
    """(mean_population, stddev_population, num_years) over the selected rows.

    Restated years count each time; with no selected rows the answer is (NULL, NULL, 0).
    """
    selected = population.filter((F.col("nation") == F.lit(nation))
                                 & F.col("year").between(first_year, last_year))
    return selected.agg(F.avg("population").alias("mean_population"),
                        F.stddev_samp("population").alias("stddev_population"),
                        F.count(F.lit(1)).alias("num_years"))


POPULATION_RANGE_STATS_SPARK_SQL = """
SELECT avg(population) AS mean_population, stddev_samp(population) AS stddev_population,
       count(*) AS num_years
FROM {population}
WHERE nation = :nation AND year BETWEEN :first_year AND :last_year
"""


def population_range_stats_sql(spark: SparkSession, population: DataFrame,
                               nation: str = "United States", first_year: int = 2013,
                               last_year: int = 2018) -> DataFrame:
    return spark.sql(POPULATION_RANGE_STATS_SPARK_SQL,
                     args={"nation": nation, "first_year": first_year, "last_year": last_year},
                     population=population)


# --- yearly sums and best year -----------------------------------------------

def yearly_quarter_sums(observations: DataFrame, periods: list[str] | None = None,
                        exact: bool = False) -> DataFrame:
    """Per (series_id, year): sum of non-NULL values over ``periods``, with counts.

    The sum is taken exactly in decimal and returned as a double; with
    ``exact=True`` the decimal sum is kept as ``exact_sum`` for ranking.  It is NULL
    where a value is too large or too fine for it; the sum is then that of the doubles.
    """
    periods = periods or QUARTERS
    rows = observations.filter(F.col("period").isin(*periods))
    out = rows.groupBy("series_id", "year").agg(
        exact_sum("value").alias("exact_sum"),
        F.sum("value").alias("_sum"),
        F.count(F.lit(1)).alias("row_count"),
        F.count("value").alias("value_count"))
    out = out.withColumn("summed_value", F.coalesce(F.col("exact_sum").cast("double"), "_sum"))
    cols = ["series_id", "year", "summed_value", "row_count", "value_count"]
    return out.select(*cols, "exact_sum") if exact else out.select(*cols)


def best_years(observations: DataFrame, ties: str = "earliest",
               periods: list[str] | None = None) -> DataFrame:
    """(series_id, best_year, summed_value) ranked on exact sums; NULL sums rank last.

    ``ties`` is ``earliest``, ``latest`` or ``all``.
    """
    # Doubles keep the order of the exact sums, which decide where two doubles are equal.
    sums = yearly_quarter_sums(observations, periods, exact=True).withColumn(
        "_rank", F.struct("summed_value", "exact_sum"))
    best = top_per_group(sums, ["series_id"], "_rank", "year", ties=ties,
                         carry=["summed_value"])
    return best.select("series_id", F.col("year").alias("best_year"), "summed_value")


def series_best_year(observations: DataFrame, series: DataFrame, ties: str = "earliest",
                     periods: list[str] | None = None) -> DataFrame:
    """Best year per series with its label; unregistered series are 'Unknown series'.

    A series registered k times gets k rows, one per registry row.
    """
    best = best_years(observations, ties, periods)
    labels = series.select("series_id", "series_label")
    return (best.join(labels, "series_id", "left")
            .select("series_id",
                    F.coalesce(F.col("series_label"), F.lit(UNKNOWN_SERIES)).alias("series_label"),
                    "best_year", "summed_value"))


def best_year_history(history: DataFrame, landings: DataFrame | None = None) -> DataFrame:
    """Each series' best year from every moment at which it became another one.

    ``history`` holds each observation's values with the time from which they were known
    (``known_from``), ``landings`` the times at which releases landed (``landed_at``); without it
    they are taken from ``history``.  A year's sum is that of the values known of its quarters,
    from one change to the next.

    The landing times are the leaves of a binary tree.  A sum is noted at the few nodes that
    cover its time, and the best one at a moment is the greatest on the way from its leaf to
    the root.  So no row is made for each year at each moment, and no task needs a whole series.
    """
    shared_dir(history.sparkSession)  # checkpoints go there
    if landings is None:
        landings = history.select(F.col("known_from").alias("landed_at"))
    times = landings.agg(F.array_sort(F.collect_set("landed_at")).alias("_all")).select(
        F.posexplode("_all").alias("_place", "known_from"))
    leaves = max(1, times.count())
    # A row has many nodes, so tasks are kept small; a series' years are dealt over eight of them at most.
    tasks = int(history.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    changes = history.filter(F.col("period").isin(*QUARTERS)).withColumn("_share", F.pmod("year", F.lit(8))).repartition(
        tasks, "series_id", "_share").groupBy("series_id", "_share", "year", "known_from").agg(
        *[F.max(F.when(F.col("period") == q, F.struct("value"))).alias(q) for q in QUARTERS])
    changes = changes.join(broadcast_if_bounded(times), "known_from")
    year = Window.partitionBy("series_id", "_share", "year").orderBy("known_from")
    spans = changes.select("series_id", "year", "known_from", (F.col("_place") + leaves).alias("_from"),
                           (F.lead("_place", 1, leaves).over(year) + leaves).alias("_to"),
                           *[F.last(q, ignorenulls=True).over(year)["value"].alias(q) for q in QUARTERS])
    known = F.coalesce(*QUARTERS).isNotNull()
    exact = sum((F.when(F.col(q).isNull(), 0).otherwise(exact_decimal(F.col(q)).try_cast("decimal(35,15)")) for q in QUARTERS),
                F.lit(0).cast("decimal(35,15)"))
    rounded = sum((F.coalesce(q, F.lit(0.0)) for q in QUARTERS), F.lit(0.0))
    sums = spans.withColumn("_exact", F.when(known, exact)).withColumn(
        "summed_value", F.when(known, F.coalesce(F.col("_exact").cast("double"), rounded)))
    total = F.struct("summed_value", "_exact", (-F.col("year").cast("long")).alias("_before"))
    sums = sums.select("series_id", "known_from", "_from", "_to", total.alias("_top")).checkpoint()  # read twice
    levels = range((2 * leaves).bit_length())
    noted = sums.select("series_id", F.explode(_covering_nodes("_from", "_to", levels)).alias("_node"), "_top")
    asked = sums.select("series_id", "known_from", "_from").distinct().select(
        "series_id", "known_from", F.explode(F.array(*[F.shiftright("_from", k) for k in levels])).alias("_node"))
    tops = noted.groupBy("series_id", "_node").agg(F.max("_top").alias("_top"))
    best = asked.join(tops, ["series_id", "_node"]).groupBy("series_id", "known_from").agg(F.max("_top").alias("_top")).select(
        "series_id", F.col("known_from").alias("changed_at"), (-F.col("_top._before")).cast("int").alias("best_year"),
        "_top.summed_value")
    before = best.withColumn("previous_best_year", F.lag("best_year").over(
        Window.partitionBy("series_id").orderBy("changed_at")))
    return before.filter(~F.col("best_year").eqNullSafe(F.col("previous_best_year"))).select(
        "series_id", "changed_at", "best_year", "summed_value", "previous_best_year")


def _covering_nodes(first: str, end: str, levels: range) -> Column:
    """The nodes of a binary tree whose leaves are those from ``first`` to before ``end``, each once.

    The parent of node n is n // 2; at most two nodes are needed of each level.
    """
    nodes = []
    for k in levels:
        left, right = F.shiftright(F.col(first) + ((1 << k) - 1), k), F.shiftright(end, k)
        nodes += [F.when((left < right) & (left % 2 == 1), left), F.when((left < right) & (right % 2 == 1), right - 1)]
    return F.array_compact(F.array(*nodes))


# The greatest (sum, -year) is the largest sum and, among equals, the earliest year; a
# NULL sum is smaller than any number.  Sums are exact unless a value has no exact decimal.
SERIES_BEST_YEAR_SPARK_SQL = """
WITH quarters AS (
  SELECT series_id, year, value, try_cast(value AS DECIMAL(38, 15)) AS exact_value
  FROM {observations}
  WHERE period IN ('Q01', 'Q02', 'Q03', 'Q04')
), sums AS (
  SELECT series_id, year, sum(value) AS rounded,
         if(count(value) = count_if(double(exact_value) = value), try_sum(exact_value), NULL) AS exact
  FROM quarters
  GROUP BY series_id, year
), best AS (
  SELECT series_id, max(struct(coalesce(double(exact), rounded) AS total, exact, -bigint(year) AS before)) AS top
  FROM sums
  GROUP BY series_id
)
SELECT series_id, coalesce(series_label, 'Unknown series') AS series_label,
       int(-top.before) AS best_year, top.total AS summed_value
FROM best LEFT JOIN (SELECT series_id, series_label FROM {series}) USING (series_id)
"""


def series_best_year_sql(spark: SparkSession, observations: DataFrame,
                         series: DataFrame) -> DataFrame:
    return spark.sql(SERIES_BEST_YEAR_SPARK_SQL, observations=observations, series=series)


# --- series_vs_population ------------------------------------------------------

def series_vs_population(observations: DataFrame, population: DataFrame,
                         series_id: str = "PXS00000000", period: str = "Q01") -> DataFrame:
    """One series' value for one period per year, beside every population row of that year.

    Sorted by year; an observation with no population that year keeps a NULL.
    """
    selected = observations.filter((F.col("series_id") == F.lit(series_id))
                                   & (F.col("period") == F.lit(period)))
    pop = broadcast_if_bounded(population.select("year", "population"))
    return (selected.join(pop, "year", "left")
            .select("year", F.col("value").alias("q1_value"), "population")
            .orderBy("year"))


SERIES_VS_POPULATION_SPARK_SQL = """
SELECT o.year, o.value AS q1_value, p.population
FROM {observations} o LEFT JOIN {population} p ON p.year = o.year
WHERE o.series_id = :series_id AND o.period = :period
ORDER BY o.year
"""


def series_vs_population_sql(spark: SparkSession, observations: DataFrame,
                             population: DataFrame, series_id: str = "PXS00000000",
                             period: str = "Q01") -> DataFrame:
    return spark.sql(SERIES_VS_POPULATION_SPARK_SQL,
                     args={"series_id": series_id, "period": period},
                     observations=observations, population=population)


# --- parity ---------------------------------------------------------------------

def parity_diff_gold(spark: SparkSession, observations: DataFrame, series: DataFrame,
                     population: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Rows on which the SQL and DataFrame forms of the three answers disagree.

    Compares both directions with multiplicity; two correct forms give no rows.  Doubles
    are equal when they differ by ``tolerance`` times the larger one at most.
    """
    pairs = [
        ("population_range_stats", population_range_stats_sql(spark, population),
         population_range_stats(population)),
        ("series_best_year", series_best_year_sql(spark, observations, series),
         series_best_year(observations, series)),
        ("series_vs_population", series_vs_population_sql(spark, observations, population),
         series_vs_population(observations, population)),
    ]
    out = None
    for name, sql_form, df_form in pairs:
        d = (surplus_rows(sql_form, df_form, "sql_only", "dataframe_only", tolerance)
             .select(F.lit(name).alias("dataset"), "side", "row_json", "surplus"))
        out = d if out is None else out.unionByName(d)
    return out


# --- reference SQL (DuckDB dialect, over the raw tables) ---------------------------------------

# Exact decimal sums per series and year over the four quarters.
_QUARTER_SUMS = f"""
SELECT series_id, year,
       SUM(CASE WHEN value IS NOT NULL THEN TRY_CAST(value_text AS DECIMAL(38, 15)) END) AS exact_sum,
       COUNT(*) AS row_count, COUNT(value) AS value_count
FROM ({CLEAN_LINES_SQL}) c
WHERE period IN ('Q01', 'Q02', 'Q03', 'Q04')
GROUP BY series_id, year
"""

YEARLY_QUARTER_SUMS_SQL = f"""
SELECT series_id, year, CAST(exact_sum AS DOUBLE) AS summed_value,
       CAST(row_count AS BIGINT) AS row_count, CAST(value_count AS BIGINT) AS value_count
FROM ({_QUARTER_SUMS}) s
"""

SERIES_BEST_YEAR_SQL = f"""
SELECT b.series_id, coalesce(d.series_label, 'Unknown series') AS series_label,
       b.year AS best_year, CAST(b.exact_sum AS DOUBLE) AS summed_value
FROM (SELECT *, row_number() OVER (PARTITION BY series_id
                                   ORDER BY exact_sum DESC NULLS LAST, year ASC) AS rk
      FROM ({_QUARTER_SUMS}) s) b
LEFT JOIN ({DESCRIBE_SERIES_SQL}) d ON d.series_id = b.series_id
WHERE b.rk = 1
"""

BEST_YEAR_LATEST_TIE_SQL = f"""
SELECT series_id, year AS best_year, CAST(exact_sum AS DOUBLE) AS summed_value
FROM (SELECT *, row_number() OVER (PARTITION BY series_id
                                   ORDER BY exact_sum DESC NULLS LAST, year DESC) AS rk
      FROM ({_QUARTER_SUMS}) s) b
WHERE rk = 1
"""

BEST_YEAR_ALL_TIES_SQL = f"""
SELECT series_id, year AS best_year, CAST(exact_sum AS DOUBLE) AS summed_value
FROM (SELECT *, max(exact_sum) OVER (PARTITION BY series_id) AS top
      FROM ({_QUARTER_SUMS}) s) b
WHERE exact_sum = top OR (top IS NULL)
"""

# The best year at every landing time, from the values known then.
BEST_YEAR_HISTORY_SQL = f"""
WITH known AS (
  SELECT m.landed_at AS moment, v.series_id, v.year, v.value
  FROM (SELECT DISTINCT landed_at FROM releases) m
  JOIN ({RELEASE_VALUES_SQL}) v ON v.release_landed_at <= m.landed_at
  WHERE v.period IN ('Q01', 'Q02', 'Q03', 'Q04')
  QUALIFY row_number() OVER (PARTITION BY m.landed_at, v.series_id, v.year, v.period
                             ORDER BY v.published_at DESC, v.release_id DESC) = 1),
sums AS (
  SELECT moment, series_id, year, sum(CAST(value AS DECIMAL(38, 15))) AS total FROM known GROUP BY ALL),
best AS (
  SELECT * FROM sums
  QUALIFY row_number() OVER (PARTITION BY moment, series_id ORDER BY total DESC NULLS LAST, year) = 1),
steps AS (
  SELECT *, lag(year) OVER (PARTITION BY series_id ORDER BY moment) AS before FROM best)
SELECT series_id, moment AS changed_at, year AS best_year, CAST(total AS DOUBLE) AS summed_value,
       before AS previous_best_year
FROM steps WHERE before IS DISTINCT FROM year
"""

SERIES_VS_POPULATION_SQL = f"""
SELECT o.year, o.value AS q1_value, p.population
FROM ({CLEAN_LINES_SQL}) o
LEFT JOIN ({CLEAN_POPULATION_SQL}) p ON p.year = o.year
WHERE o.series_id = 'PXS00000000' AND o.period = 'Q01'
"""

# Two correct forms of the three answers disagree on no row.
PARITY_DIFF_GOLD_SQL = """
SELECT CAST(NULL AS VARCHAR) AS dataset, CAST(NULL AS VARCHAR) AS side,
       CAST(NULL AS VARCHAR) AS row_json, CAST(NULL AS BIGINT) AS surplus
WHERE false
"""
