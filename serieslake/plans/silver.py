"""Silver layer: typed, rule-checked observations, labelled series and population.

The seven named rules are declared here once and used both to filter
(``enforce``), to set rejected rows aside (``quarantine_rejected_rows``) and to
count (``quality_rule_report``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from serieslake.functions.text import blank_to_null, build_label, parse_double, parse_int
from serieslake.operators.joins import broadcast_if_bounded, decode
from serieslake.operators.quality import (Rule, enforce, non_empty, not_null, positive,
                                          rejected, rule_report)


def observation_rules(year_col: str = "year") -> list[Rule]:
    return [
        Rule("data", "valid_series_id", non_empty("series_id"), "drop"),
        Rule("data", "valid_year", not_null(year_col), "drop"),
        Rule("data", "valid_period", non_empty("period"), "drop"),
        Rule("data", "valid_value", not_null("value"), "warn"),
    ]


def series_rules() -> list[Rule]:
    return [Rule("series", "valid_series_id", non_empty("series_id"), "drop")]


def population_rules() -> list[Rule]:
    return [
        Rule("population", "valid_year", not_null("year"), "drop"),
        Rule("population", "valid_population", positive("population"), "drop"),
    ]


def typed_observations(landed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Landed observation text typed: year as int, value as double, blank footnotes NULL."""
    return landed.select(*(keep or []), "series_id", parse_int("year").alias("year"), "period",
                         parse_double("value").alias("value"),
                         blank_to_null("footnote_codes").alias("footnote_codes"))


def clean_observations(landed: DataFrame, observation: Observation | None = None,
                       keep: list[str] | None = None) -> DataFrame:
    """Typed observations passing the drop rules; NULL values stay (a warn rule).

    ``keep`` carries extra landed columns (such as ``release_id``) through for
    jobs that need them; the silver table itself has none.
    """
    return enforce(typed_observations(landed, keep), observation_rules(), observation)


def quarantine_rejected_rows(landed: DataFrame) -> DataFrame:
    """Landed lines that the silver drop rules reject, with the failing rule names.

    Together with ``clean_observations`` this accounts for every landed line once.
    """
    checked = landed.select("line_id", "release_id", "line_no", "series_id", "year", "period",
                            "value", "footnote_codes", parse_int("year").alias("_year"))
    return rejected(checked, observation_rules("_year")).drop("_year")


def describe_series(landed_registry: DataFrame, landed_lookups: DataFrame) -> DataFrame:
    """Registered series with their five codes decoded and a readable label."""
    series = enforce(landed_registry, series_rules())
    dims = [("sector", "sector_code"), ("class", "class_code"), ("measure", "measure_code"),
            ("duration", "duration_code"), ("seasonal", "seasonal")]
    lookups = broadcast_if_bounded(landed_lookups.select("dim", "code", "name"))
    for dim, code_col in dims:
        lookup = lookups.filter(F.col("dim") == dim).select("code", "name")
        series = decode(series, lookup, code_col, f"{dim}_name", bounded=True)
    return series.select(
        "series_id", "sector_code", "sector_name", "class_code", "class_name", "measure_code",
        "measure_name", "duration_code", "duration_name", "seasonal", "seasonal_name",
        "begin_year", "begin_period", "end_year", "end_period",
        build_label("sector_name", "class_name", "measure_name", "duration_name",
                    "seasonal_name").alias("series_label"))


def typed_population(landed_population: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Population records typed: year from text, population truncated toward zero."""
    return landed_population.select(
        *(keep or []), parse_int("Year").alias("year"), F.col("Nation").alias("nation"),
        F.col("Population").try_cast("bigint").alias("population"))


def clean_population(landed_population: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Population records with a year and a positive population; nothing deduplicated."""
    return enforce(typed_population(landed_population, keep), population_rules())


def quality_rule_report(landed_observations: DataFrame, landed_registry: DataFrame,
                        landed_population: DataFrame) -> DataFrame:
    """Passed and failed counts of the seven rules, each over all rows its dataset sees."""
    return (rule_report(typed_observations(landed_observations), observation_rules())
            .unionByName(rule_report(landed_registry, series_rules()))
            .unionByName(rule_report(typed_population(landed_population), population_rules())))


# --- reference SQL (DuckDB dialect, over the raw tables) ---------------------------------------

# Every landed line typed as in the silver layer, before the drop rules, with
# its release id, line position and the untyped value text.
TYPED_LINES_SQL = r"""
SELECT line_id, release_id, line_no, series_id, period, footnote_codes, value_text,
       CASE WHEN regexp_full_match(year_text, '[+-]?[0-9]+')
            THEN TRY_CAST(year_text AS INTEGER) END AS year,
       CASE WHEN regexp_full_match(value_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(value_text AS DOUBLE) END AS value
FROM (SELECT line_id, release_id, line_no, trim(series_id, ' ') AS series_id,
             trim(year, ' ') AS year_text, trim(period, ' ') AS period,
             trim(value, ' ') AS value_text, NULLIF(trim(footnote_codes, ' '), '') AS footnote_codes
      FROM series_values) t
"""

# Typed lines that pass the three drop rules.
CLEAN_LINES_SQL = f"""
SELECT * FROM ({TYPED_LINES_SQL}) typed
WHERE series_id <> '' AND year IS NOT NULL AND period <> ''
"""

CLEAN_OBSERVATIONS_SQL = f"""
SELECT series_id, year, period, value, footnote_codes FROM ({CLEAN_LINES_SQL}) c
"""

QUARANTINE_REJECTED_ROWS_SQL = r"""
SELECT line_id, release_id, line_no, series_id, year, period, value, footnote_codes, reasons
FROM (
  SELECT line_id, release_id, line_no, trim(series_id, ' ') AS series_id, trim(year, ' ') AS year,
         trim(period, ' ') AS period, trim(value, ' ') AS value,
         trim(footnote_codes, ' ') AS footnote_codes,
         list_filter([
           CASE WHEN coalesce(trim(series_id, ' '), '') = '' THEN 'valid_series_id' END,
           CASE WHEN NOT coalesce(regexp_full_match(trim(year, ' '), '[+-]?[0-9]+')
                                  AND TRY_CAST(trim(year, ' ') AS INTEGER) IS NOT NULL, false)
                THEN 'valid_year' END,
           CASE WHEN coalesce(trim(period, ' '), '') = '' THEN 'valid_period' END],
           lambda x: x IS NOT NULL) AS reasons
  FROM series_values) t
WHERE len(reasons) > 0
"""

# Registry lines with their five codes decoded and the readable label.
DESCRIBE_SERIES_SQL = r"""
WITH reg AS (
  SELECT trim(series_id, ' ') AS series_id, trim(sector_code, ' ') AS sector_code,
         trim(class_code, ' ') AS class_code, trim(measure_code, ' ') AS measure_code,
         trim(duration_code, ' ') AS duration_code, trim(seasonal, ' ') AS seasonal,
         trim(begin_year, ' ') AS begin_year, trim(begin_period, ' ') AS begin_period,
         trim(end_year, ' ') AS end_year, trim(end_period, ' ') AS end_period
  FROM series_registry),
lk AS (SELECT dim, trim(code, ' ') AS code, trim(name, ' ') AS name FROM code_lookups)
SELECT r.series_id, r.sector_code, a.name AS sector_name, r.class_code, b.name AS class_name,
       r.measure_code, c.name AS measure_name, r.duration_code, d.name AS duration_name,
       r.seasonal, e.name AS seasonal_name, r.begin_year, r.begin_period, r.end_year,
       r.end_period, concat_ws(' — ', a.name, b.name, c.name, d.name, e.name) AS series_label
FROM reg r
LEFT JOIN lk a ON a.dim = 'sector' AND a.code = r.sector_code
LEFT JOIN lk b ON b.dim = 'class' AND b.code = r.class_code
LEFT JOIN lk c ON c.dim = 'measure' AND c.code = r.measure_code
LEFT JOIN lk d ON d.dim = 'duration' AND d.code = r.duration_code
LEFT JOIN lk e ON e.dim = 'seasonal' AND e.code = r.seasonal
WHERE r.series_id <> ''
"""


def _rule_counts(dataset: str, rule: str, action: str, passes: str, source: str) -> str:
    return (f"SELECT '{dataset}' AS dataset, '{rule}' AS rule, '{action}' AS action, "
            f"count(*) FILTER (WHERE coalesce({passes}, false)) AS passed, "
            f"count(*) FILTER (WHERE NOT coalesce({passes}, false)) AS failed FROM ({source}) s")


# The registry lines and typed population records the series and population rules see.
_REGISTRY_IDS = "SELECT trim(series_id, ' ') AS series_id FROM series_registry"

# Observation and registry rule counts; the population rules are added beside the
# population SQL (``population.QUALITY_RULE_REPORT_SQL``).
DATA_AND_SERIES_RULES_SQL = "\nUNION ALL\n".join([
    _rule_counts("data", "valid_series_id", "drop", "series_id <> ''", TYPED_LINES_SQL),
    _rule_counts("data", "valid_year", "drop", "year IS NOT NULL", TYPED_LINES_SQL),
    _rule_counts("data", "valid_period", "drop", "period <> ''", TYPED_LINES_SQL),
    _rule_counts("data", "valid_value", "warn", "value IS NOT NULL", TYPED_LINES_SQL),
    _rule_counts("series", "valid_series_id", "drop", "series_id <> ''", _REGISTRY_IDS),
])
