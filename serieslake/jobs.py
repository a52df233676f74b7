"""Entry points: one function per named job, each taking ``(spark, base_dir)``.

``base_dir`` is the folder holding the raw tables as ``<name>.parquet``.  Every
job reads the raw tables, derives the layers it needs with the library
operators, applies its default parameters and returns a DataFrame.  Jobs that
persist data keep it under the session's shared folder (``spark.checkpoint.dir``),
in a place that belongs to ``base_dir``: running a job again replaces its table,
or goes on where the last run stopped.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from serieslake.plans import (acquisition, analytics, bronze, downloads, files, gold, lines, population,
                              refresh, registry, release_checks, revisions, silver)
from serieslake.operators.calendar import QUARTERS
from serieslake.operators.joins import broadcast_if_bounded
from serieslake.operators.profile import profile_tables
from serieslake.session import run_dir
from serieslake.sources.files import write_bytes
from serieslake.sources.raw import RAW_TABLES, read_raw
from serieslake.sources.sinks import is_folder, read_published
from serieslake.sources.tables import PartedTable, TableStore
from serieslake.streaming import lines as streams


# --- shared derivations -------------------------------------------------------

def landed_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bronze observation lines derived from the raw tables."""
    return bronze.land_observations(read_raw(spark, base_dir, "series_values"),
                                    read_raw(spark, base_dir, "releases"))


def landed_registry(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bronze registry lines derived from the raw tables."""
    return bronze.land_registry(read_raw(spark, base_dir, "series_registry"))


def landed_lookups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bronze lookups derived from the raw tables."""
    return bronze.land_code_lookups(read_raw(spark, base_dir, "code_lookups"))


def landed_population(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bronze population records derived from the raw tables."""
    return bronze.land_population(read_raw(spark, base_dir, "population_docs"))


def trimmed_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed lines trimmed as in bronze, without lineage columns."""
    return bronze.trim_observations(read_raw(spark, base_dir, "series_values"))


def silver_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver observations derived from the raw tables."""
    return silver.clean_observations(trimmed_observations(spark, base_dir))


def silver_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver series descriptions derived from the raw tables."""
    return silver.describe_series(landed_registry(spark, base_dir), landed_lookups(spark, base_dir))


def silver_population(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver population derived from the raw tables."""
    return silver.clean_population(landed_population(spark, base_dir))


def release_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean typed lines with their release id, line position and release times."""
    clean = silver.clean_observations(trimmed_observations(spark, base_dir),
                                      keep=["release_id", "line_no", "line_id"])
    return revisions.observations_with_release(clean, read_raw(spark, base_dir, "releases"))


def current(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current values (one row per key) derived from the raw tables."""
    return revisions.current_values(release_lines(spark, base_dir))


def registry_current(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current registry entries (one per series) derived from the raw tables."""
    return registry.registry_current_upsert(landed_registry(spark, base_dir))


def dated_population(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean population rows with their document's id and fetch time."""
    docs = read_raw(spark, base_dir, "population_docs").select("doc_id", "fetched_at")
    clean = silver.clean_population(landed_population(spark, base_dir), keep=["doc_id"])
    return clean.join(docs, "doc_id")


def latest_population(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest population figure per nation and year derived from the raw tables."""
    return population.population_latest(dated_population(spark, base_dir))


# --- bronze ------------------------------------------------------------------

def land_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed data line as trimmed text, with its release file and the run time."""
    return TableStore(spark, base_dir).replace("bronze_observations", landed_observations(spark, base_dir))


def land_registry(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every registry line as trimmed text, with lineage."""
    return TableStore(spark, base_dir).replace("bronze_registry", landed_registry(spark, base_dir))


def land_code_lookups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five code lookups stacked as (dim, code, name), with lineage."""
    return TableStore(spark, base_dir).replace("bronze_lookups", landed_lookups(spark, base_dir), ["dim"])


def land_population(spark: SparkSession, base_dir: str) -> DataFrame:
    """One bronze row per record of every valid population document."""
    return TableStore(spark, base_dir).replace("bronze_population", landed_population(spark, base_dir))


# --- silver ------------------------------------------------------------------

def clean_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed observation lines passing the silver drop rules."""
    return TableStore(spark, base_dir).replace("silver_observations", silver_observations(spark, base_dir))


def describe_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registered series with decoded codes and a readable label."""
    return TableStore(spark, base_dir).replace("silver_series", silver_series(spark, base_dir))


def clean_population(spark: SparkSession, base_dir: str) -> DataFrame:
    """Population records with a year and a positive population."""
    return TableStore(spark, base_dir).replace("silver_population", silver_population(spark, base_dir))


def quarantine_rejected_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed lines that the silver drop rules reject, with the failing rule names."""
    return TableStore(spark, base_dir).replace("rejected_observations", silver.quarantine_rejected_rows(trimmed_observations(spark, base_dir)))


def quality_rule_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passed and failed counts of the seven rules, each over all rows its dataset sees."""
    return silver.quality_rule_report(trimmed_observations(spark, base_dir),
                                      landed_registry(spark, base_dir),
                                      landed_population(spark, base_dir))


def load_silver_with_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the silver observations together with counts, per release, of what the rules did."""
    landed = trimmed_observations(spark, base_dir)
    return TableStore(spark, base_dir).replace_together(
        "silver_load", observations=silver.clean_observations(landed), audit=release_checks.load_audit(landed))["audit"]


# --- gold --------------------------------------------------------------------

def population_range_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean, sample deviation and count of United States population, 2013-2018."""
    return TableStore(spark, base_dir).replace(
        "gold_population_stats", gold.population_range_stats(silver_population(spark, base_dir)))


def series_best_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best year per series with its label; unregistered series are 'Unknown series'."""
    return TableStore(spark, base_dir).replace("gold_series_best_year", gold.series_best_year(
        silver_observations(spark, base_dir), silver_series(spark, base_dir)))


def series_vs_population(spark: SparkSession, base_dir: str) -> DataFrame:
    """The headline series' Q01 value per year beside every population row of that year."""
    return TableStore(spark, base_dir).replace("gold_series_vs_population", gold.series_vs_population(
        silver_observations(spark, base_dir), silver_population(spark, base_dir))).orderBy("year")


def population_range_stats_sql(spark: SparkSession, base_dir: str) -> DataFrame:
    """Population range statistics written as parameterised Spark SQL."""
    return gold.population_range_stats_sql(spark, silver_population(spark, base_dir))


def series_best_year_sql(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best year per series written as Spark SQL with chained common table expressions."""
    return gold.series_best_year_sql(spark, silver_observations(spark, base_dir),
                                     silver_series(spark, base_dir))


def series_vs_population_sql(spark: SparkSession, base_dir: str) -> DataFrame:
    """The headline series beside population written as parameterised Spark SQL."""
    return gold.series_vs_population_sql(spark, silver_observations(spark, base_dir),
                                         silver_population(spark, base_dir))


def parity_diff_gold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows on which the SQL and DataFrame forms of the three answers disagree."""
    return gold.parity_diff_gold(spark, silver_observations(spark, base_dir),
                                 silver_series(spark, base_dir),
                                 silver_population(spark, base_dir))


def yearly_quarter_sums(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per series and year: sum of the quarterly values, with row and value counts."""
    return gold.yearly_quarter_sums(silver_observations(spark, base_dir))


def best_year_all_ties(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every year tying for a series' largest sum of quarterly values."""
    return gold.best_years(silver_observations(spark, base_dir), ties="all")


def best_year_latest_tie(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each series' best year by sum of quarterly values, ties to the later year."""
    return gold.best_years(silver_observations(spark, base_dir), ties="latest")


def best_year_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each series' best year from every moment at which a landed release made it another one."""
    return gold.best_year_history(revisions.value_validity_history(
        release_lines(spark, base_dir).filter(F.col("period").isin(*QUARTERS))),
        read_raw(spark, base_dir, "releases"))


# --- revisions -------------------------------------------------------------------

def current_values_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current value per observation key, later publications winning.

    Releases that were merged by an earlier run are not read again.
    """
    lines = read_raw(spark, base_dir, "series_values")
    clean = silver.clean_observations(bronze.trim_observations(lines), keep=["release_id", "line_no", "line_id"])
    table = PartedTable(spark, TableStore(spark, base_dir).path("current_values"), "years")
    return revisions.merge_releases(
        table, clean, revisions.published_releases(read_raw(spark, base_dir, "releases"), lines))


def values_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current values as known on 2020-01-01 UTC (releases landed by then)."""
    return revisions.values_as_of(release_lines(spark, base_dir),
                                  _dt.datetime(2020, 1, 1, tzinfo=_dt.timezone.utc))


def revision_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Releases that first published or changed each key's value, with the previous value."""
    return revisions.revision_history(release_lines(spark, base_dir))


def first_vs_latest_estimate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per key: first and latest published values, releases holding it and revisions."""
    return revisions.first_vs_latest_estimate(release_lines(spark, base_dir))


def revision_magnitude_by_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per series, how often and how much its values were revised."""
    return revisions.revision_magnitude_by_series(
        revisions.first_vs_latest_estimate(release_lines(spark, base_dir)))


def release_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys added, removed or changed between the two latest full releases."""
    pair = revisions.default_release_pair(read_raw(spark, base_dir, "releases"))
    return revisions.release_diff(release_lines(spark, base_dir), pair)


def late_release_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Releases landed more than seven days after publication, with lines and overtakers."""
    return revisions.late_release_report(read_raw(spark, base_dir, "releases"),
                                         read_raw(spark, base_dir, "series_values"))


def pending_preliminary_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys whose current footnote carries 'P', with how many releases marked them so."""
    return revisions.pending_preliminary_values(release_lines(spark, base_dir))


def retract_release(spark: SparkSession, base_dir: str) -> DataFrame:
    """Take the last release back out of the current values; report each value that it had set."""
    lines = release_lines(spark, base_dir)
    release = revisions.last_release(lines)
    after = TableStore(spark, base_dir).replace("current_values_retracted", revisions.without_release(lines, release))
    return revisions.retracted_values(revisions.current_values(lines), after, release)


def value_validity_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every observation value with the span of time in which it was the known one."""
    return TableStore(spark, base_dir).replace(
        "value_history", revisions.value_validity_history(release_lines(spark, base_dir)))


def withdrawn_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current values that a later full release no longer carries."""
    return release_checks.withdrawn_observations(
        current(spark, base_dir), read_raw(spark, base_dir, "releases"), read_raw(spark, base_dir, "series_values"))


def release_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per release, the share of registered series and of expected quarterly keys it carries."""
    return release_checks.release_completeness(
        release_lines(spark, base_dir), read_raw(spark, base_dir, "releases"), registry_current(spark, base_dir))


# --- analyses over current values ------------------------------------------------------

def series_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per series: year span, quarterly and annual key counts, missing quarters, NULL values."""
    return analytics.series_coverage(current(spark, base_dir))


def quarter_over_quarter_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Percent change of each quarterly value from the calendar quarter before it."""
    return analytics.quarter_over_quarter_change(current(spark, base_dir))


def year_over_year_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Percent change of each value from the same period one year earlier."""
    return analytics.year_over_year_change(current(spark, base_dir))


def rolling_four_quarter_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean over each quarter and the three calendar quarters before it."""
    return analytics.rolling_four_quarter_mean(current(spark, base_dir))


def rebase_index_to_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarterly values as an index equal to 100 on average in 2017."""
    return analytics.rebase_index_to_year(current(spark, base_dir))


def annual_average_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each published annual average against the mean of its four quarters."""
    return analytics.annual_average_check(current(spark, base_dir))


def pivot_quarters(spark: SparkSession, base_dir: str) -> DataFrame:
    """One wide row per series-year with its four quarters and annual value."""
    return analytics.pivot_quarters(current(spark, base_dir))


def sector_measure_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean current annual value of index series at four grouping levels."""
    return analytics.sector_measure_rollup(current(spark, base_dir),
                                           registry_current(spark, base_dir))


def sector_year_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense rank of sectors within each year by mean annual value of index series."""
    return analytics.sector_year_ranking(sector_measure_rollup(spark, base_dir))


def longest_growth_streak(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per series, the longest run of consecutive quarters that each rose; latest on ties."""
    return analytics.longest_growth_streak(current(spark, base_dir))


def missing_quarters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per series and year inside the series' quarterly span, the absent quarters."""
    return analytics.missing_quarters(current(spark, base_dir))


def registry_span_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Series whose registered begin or end differs from the observed quarterly span."""
    return analytics.registry_span_mismatch(registry_current(spark, base_dir),
                                            current(spark, base_dir))


def seasonal_pair_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unadjusted over adjusted value for series differing only in seasonal adjustment."""
    return analytics.seasonal_pair_ratio(registry_current(spark, base_dir),
                                         current(spark, base_dir))


def zscore_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarterly values more than three sample deviations from their series mean."""
    return analytics.zscore_outliers(current(spark, base_dir))


def top_growth_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 series whose annual value grew most from 2015 to 2025."""
    return analytics.top_growth_series(current(spark, base_dir))


def series_linear_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares line of annual value against year per series, with R squared."""
    return analytics.series_linear_trend(current(spark, base_dir))


def forecast_annual_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next year's annual value per series from a trend that counts recent years more."""
    return analytics.forecast_annual_value(current(spark, base_dir))


def forecast_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every annual value beside its forecast from earlier years alone."""
    return analytics.forecast_backtest(current(spark, base_dir))


def seasonal_factors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean ratio of each quarter's value to its year's annual average, per series."""
    return analytics.seasonal_factors(current(spark, base_dir))


def fill_missing_quarters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarterly values with gaps of up to four quarters filled on a straight line."""
    return analytics.fill_missing_quarters(current(spark, base_dir))


def downturn_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every downturn of every series, with its peak, trough and recovery."""
    return analytics.downturn_episodes(current(spark, base_dir))


def latest_figures_bulletin(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each series' newest quarterly figure with label and changes, from the published current values."""
    published = publish_current_values_by_year(spark, base_dir)
    return TableStore(spark, base_dir).replace(
        "gold_latest_figures", analytics.latest_figures(published, registry_label_history(spark, base_dir)))


# --- registry and lookups ------------------------------------------------------------

def registry_current_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current registry entry per series, the latest landed line winning.

    Registry batches that were merged by an earlier run are not read again.
    """
    table = PartedTable(spark, TableStore(spark, base_dir).path("current_registry"), "bucket")
    return registry.merge_registrations(table, landed_registry(spark, base_dir))


def registry_change_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Insert and update events per series in landing order, with the changed columns."""
    return registry.registry_change_log(landed_registry(spark, base_dir))


def registry_label_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every readable label a series has carried, with the time it took effect."""
    return registry.registry_label_history(landed_registry(spark, base_dir), landed_lookups(spark, base_dir))


def unknown_codes_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Codes used by registered series that no lookup row of their dimension decodes."""
    return registry.unknown_codes_report(landed_registry(spark, base_dir),
                                         landed_lookups(spark, base_dir))


def unregistered_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Series with observations but no registry entry, with row count and year span."""
    return registry.unregistered_series(silver_observations(spark, base_dir),
                                        silver_series(spark, base_dir))


def unused_registry_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registered series that never appear among the observations."""
    return registry.unused_registry_series(silver_series(spark, base_dir),
                                           silver_observations(spark, base_dir))


def code_lookup_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Codes listed more than once in a lookup and whether their descriptions disagree."""
    return registry.code_lookup_conflicts(landed_lookups(spark, base_dir))


def search_series_by_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registered series whose label contains 'factories', ignoring case."""
    return registry.search_series_by_label(silver_series(spark, base_dir))


def sector_hierarchy_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each sector's chain of ancestors from the lookup's display levels."""
    return registry.sector_hierarchy_paths(read_raw(spark, base_dir, "code_lookups"))


# --- population ------------------------------------------------------------------------

def population_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """One population figure per nation and year from the latest document stating it."""
    return latest_population(spark, base_dir)


def population_stats_by_nation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per nation over 2013-2018: mean, sample and population deviation, counts."""
    return population.population_stats_by_nation(silver_population(spark, base_dir))


def population_growth_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year-on-year growth per nation where the nation has the previous year."""
    return population.population_growth_rate(latest_population(spark, base_dir))


def per_capita_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Annual values per million persons of the United States in the same year."""
    return population.per_capita_values(current(spark, base_dir),
                                        latest_population(spark, base_dir))


def series_population_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of each series' annual values with United States population."""
    return population.series_population_correlation(current(spark, base_dir),
                                                    latest_population(spark, base_dir))


def series_vs_nation_population(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every series' Q01 value per year beside the United States' latest population."""
    return population.series_vs_nation_population(current(spark, base_dir),
                                                  latest_population(spark, base_dir))


# --- line checks and sketches ------------------------------------------------------------

def duplicate_observation_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observation keys repeated within one release, flagging conflicting values."""
    clean = silver.clean_observations(trimmed_observations(spark, base_dir),
                                      keep=["release_id"])
    return lines.duplicate_observation_keys(clean)


def exact_duplicate_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of raw lines with identical content in one release, and their line ids."""
    return lines.exact_duplicate_lines(read_raw(spark, base_dir, "series_values"))


def footnote_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines and distinct series carrying each footnote code character."""
    return lines.footnote_frequency(silver_observations(spark, base_dir))


def approx_value_quantiles_by_measure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of current values per measure."""
    return lines.approx_value_quantiles_by_measure(current(spark, base_dir),
                                                   registry_current(spark, base_dir))


def approx_distinct_series_per_release(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines per release and an estimate of its distinct trimmed series ids."""
    return lines.approx_distinct_series_per_release(read_raw(spark, base_dir, "series_values"))


def approx_heavy_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Series holding at least 1% of all landed lines."""
    return lines.approx_heavy_series(read_raw(spark, base_dir, "series_values"))


def profile_raw_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing, blank and distinct values, text lengths and the commonest value of every raw column."""
    return profile_tables({name: spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet") for name in RAW_TABLES})


# --- acquisition --------------------------------------------------------------------------

def discover_listing_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """File names to download per listing page, sorted and numbered by code point."""
    return acquisition.discover_listing_files(read_raw(spark, base_dir, "listing_pages"))


def extract_anchor_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Targets of plain anchor tags pointing at productivity files, in text order."""
    return acquisition.extract_anchor_links(read_raw(spark, base_dir, "listing_pages"))


def build_download_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Download URLs and file names for the extracted anchor links."""
    return acquisition.build_download_manifest(extract_anchor_links(spark, base_dir))


def _land_saved_bytes(spark: SparkSession, responses: DataFrame) -> str:
    """Land the exact latest saved bytes per file name and return the landing folder."""
    landing = f"{run_dir(spark, 'landed_bytes')}/files"
    classified = acquisition.classify_responses(responses)
    acquisition.write_landed_bytes(acquisition.landed_files(classified), landing)
    return landing


def land_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outcome of every download attempt; saved bytes landed per file name."""
    responses = read_raw(spark, base_dir, "fetch_responses")
    _land_saved_bytes(spark, responses)
    return acquisition.land_responses(responses)


def parse_landed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observation rows parsed from fetched data file bodies."""
    return acquisition.parse_landed_lines(read_raw(spark, base_dir, "fetch_responses"))


def acquire_and_land(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per listing fetch and listed file: attempts, outcome and landed size."""
    responses = read_raw(spark, base_dir, "fetch_responses")
    _land_saved_bytes(spark, responses)
    return acquisition.acquire_and_land(read_raw(spark, base_dir, "listing_pages"), responses)


def mirror_downloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keep a folder with the last saved bytes of every downloaded file, and report their versions."""
    store = TableStore(spark, base_dir)
    responses = acquisition.classify_responses(read_raw(spark, base_dir, "fetch_responses"))
    versions = store.replace("file_versions", acquisition.file_versions(responses))
    last = broadcast_if_bounded(versions.select("file_name", "response_id"))
    store.replace("file_mirror_log", write_bytes(responses.join(last, ["file_name", "response_id"]), store.path("files")))
    return versions


def fetch_failure_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per file name, attempts by outcome, failure statuses and last save."""
    return acquisition.fetch_failure_summary(
        acquisition.classify_responses(read_raw(spark, base_dir, "fetch_responses")))


def listing_file_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files new, modified or removed between consecutive listings (by fetch time, page id)."""
    return acquisition.listing_file_changes(read_raw(spark, base_dir, "listing_pages"))


def plan_next_downloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which files to download, keep or remove, by the newest listing."""
    return acquisition.plan_next_downloads(
        read_raw(spark, base_dir, "listing_pages"),
        acquisition.classify_responses(read_raw(spark, base_dir, "fetch_responses")))


def validate_population_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each population document is well-formed and holds a data array."""
    docs = read_raw(spark, base_dir, "population_docs")
    files.write_valid_documents(docs, f"{run_dir(spark, 'landed_population')}/documents")
    return acquisition.validate_population_json(docs)


def population_json_schema_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """(doc_id, field, json_type, records) over the records of valid documents."""
    return acquisition.population_json_schema_drift(
        read_raw(spark, base_dir, "population_docs"))


# --- persisted datasets ------------------------------------------------------------------------

def _refreshed_tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return {name: read_raw(spark, base_dir, name)
            for name in ["series_values", "releases", "series_registry", "code_lookups", "population_docs"]}


def refresh_all_layers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild all ten bronze, silver and gold datasets; report each one's row count."""
    return refresh.refresh_all_layers(spark, _refreshed_tables(spark, base_dir), TableStore(spark, base_dir).folder)


def refresh_changed_layers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refresh the layers as after a new population fetch: only what follows from it is rebuilt.

    The tables are first brought to their state before the last population document, then to
    the present one, which is reported.
    """
    store, raw = TableStore(spark, base_dir, "layers"), _refreshed_tables(spark, base_dir)
    fetch = F.struct("fetched_at", "doc_id")
    before = raw["population_docs"].filter(fetch < raw["population_docs"].agg(F.max(fetch)).scalar())
    refresh.refresh_changed_layers(spark, raw | {"population_docs": before}, store)
    return refresh.refresh_changed_layers(spark, raw, store)


def publish_current_values_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current values published as a year-partitioned folder, rewriting changed years only."""
    path = TableStore(spark, base_dir).path("publish_current_values_by_year")
    refresh.publish_by_year(current(spark, base_dir), path)
    return refresh.read_by_year(spark, path, revisions.CURRENT_COLUMNS)


# --- streaming -----------------------------------------------------------------------------------

def _line_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """A stream over the landed observation files of ``base_dir``."""
    schema = read_raw(spark, base_dir, "series_values").schema
    table = f"{base_dir.rstrip('/')}/series_values.parquet"
    if is_folder(spark, table):
        return streams.line_stream(spark, table, schema)
    return streams.line_stream(spark, base_dir, schema, glob="series_values.parquet")


def incremental_observation_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bronze observation lines appended run by run from a file stream, exactly once."""
    out = TableStore(spark, base_dir).path("incremental_observation_ingest")
    streams.run_incremental_ingest(_line_stream(spark, base_dir),
                                   read_raw(spark, base_dir, "releases"),
                                   f"{out}/bronze_observations", f"{out}/_checkpoint")
    cols = ["line_id", "release_id", "line_no", *bronze.OBSERVATION_TEXT, "_source_file",
            "_ingest_ts"]
    return spark.read.parquet(f"{out}/bronze_observations").select(*cols)


def stream_daily_landing_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines and releases per UTC landing day and release kind, kept by a stateful stream."""
    out = TableStore(spark, base_dir).path("stream_daily_landing_counts")
    streams.run_daily_landing_counts(_line_stream(spark, base_dir),
                                     read_raw(spark, base_dir, "releases"),
                                     f"{out}/counts", f"{out}/_checkpoint")
    return read_published(spark, f"{out}/counts")


def stream_current_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current values kept by a stateful stream; later publications win in any arrival order."""
    out = TableStore(spark, base_dir).path("stream_current_values")
    streams.run_current_values(_line_stream(spark, base_dir),
                               read_raw(spark, base_dir, "releases"),
                               f"{out}/current_values", f"{out}/_checkpoint")
    return read_published(spark, f"{out}/current_values")


def stream_dedup_redeliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streamed lines with redeliveries dropped, however late they come."""
    out = TableStore(spark, base_dir).path("stream_dedup_redeliveries")
    streams.run_dedup(_line_stream(spark, base_dir), f"{out}/lines", f"{out}/_checkpoint")
    schema = read_raw(spark, base_dir, "series_values").schema
    return spark.read.schema(schema).parquet(f"{out}/lines").select(*schema.names)


def stream_late_line_routing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each streamed line's landing delay; late lines to quarantine, the rest to bronze."""
    out = TableStore(spark, base_dir).path("stream_late_line_routing")
    streams.run_late_routing(_line_stream(spark, base_dir),
                             read_raw(spark, base_dir, "releases"),
                             f"{out}/late_lines", f"{out}/bronze_on_time", f"{out}/_checkpoint")
    cols = ["line_id", "release_id", "delay_hours", "is_late"]
    late = spark.read.parquet(f"{out}/late_lines").select(*cols)
    on_time = spark.read.parquet(f"{out}/bronze_on_time").select(*cols)
    return late.unionByName(on_time)


# --- ingest from landed files ---------------------------------------------------------------------

def _landed_download_dir(spark: SparkSession, base_dir: str) -> str:
    """Land the latest saved body per file name as text and return the landing folder."""
    landing = f"{run_dir(spark, 'landed_downloads')}/files"
    classified = acquisition.classify_responses(read_raw(spark, base_dir, "fetch_responses"))
    files.write_landed_files(acquisition.landed_files(classified), landing)
    return landing


def land_fetched_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observation lines of the landed data files, bound by header."""
    return files.ingest_observation_files(spark, _landed_download_dir(spark, base_dir))


def land_fetched_lookups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five landed lookup files as (dim, code, name) bound by position, with lineage."""
    return files.ingest_lookup_files(spark, _landed_download_dir(spark, base_dir))


def _last_saved(spark: SparkSession, base_dir: str, names: list[str]) -> DataFrame:
    """The last saved body of each of the named files."""
    responses = acquisition.classify_responses(read_raw(spark, base_dir, "fetch_responses"))
    return acquisition.landed_files(responses.filter(F.col("file_name").isin(names)))


def land_fetched_registry(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registry lines of the last downloaded registry file, bound by header name, with lineage."""
    return TableStore(spark, base_dir).replace(
        "bronze_fetched_registry", downloads.registry_lines(_last_saved(spark, base_dir, [downloads.REGISTRY_FILE])))


def best_year_from_downloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best year per series with its label, every layer being built from the downloaded files alone."""
    store = TableStore(spark, base_dir, "from_downloads")
    landed = store.replace("files", _last_saved(spark, base_dir, downloads.ALL_FILES))
    lines = store.replace("bronze_observations", downloads.observation_lines(landed))
    entries = store.replace("bronze_registry", downloads.registry_lines(landed))
    lookups = store.replace("bronze_lookups", downloads.lookup_lines(landed))
    observations = store.replace("silver_observations", silver.clean_observations(lines))
    series = store.replace("silver_series", silver.describe_series(entries, lookups))
    return store.replace("gold_series_best_year", gold.series_best_year(observations, series))


def land_population_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid population documents landed as files and read back as multi-line JSON."""
    landing = f"{run_dir(spark, 'landed_population')}/documents"
    files.write_valid_documents(read_raw(spark, base_dir, "population_docs"), landing)
    return files.ingest_population_files(spark, landing)
