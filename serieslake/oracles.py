"""Reference SQL (DuckDB dialect) stating what some jobs return, over the raw tables.

Each statement reads the raw tables as views named after them and re-derives
everything from the landed text, so it checks the whole pipeline of its job,
not only the last step.  The statements live beside their jobs; this module
only gathers them by job name.
"""

from __future__ import annotations

from serieslake.operators.profile import profile_sql
from serieslake.plans import (acquisition, analytics, downloads, gold, lines, refresh, registry,
                              release_checks, revisions, silver)
from serieslake.sources.raw import RAW_TABLES
from serieslake.streaming import lines as streams

ORACLE_SQL: dict[str, str] = {
    "clean_observations": silver.CLEAN_OBSERVATIONS_SQL,
    "describe_series": silver.DESCRIBE_SERIES_SQL,
    "quarantine_rejected_rows": silver.QUARANTINE_REJECTED_ROWS_SQL,
    "yearly_quarter_sums": gold.YEARLY_QUARTER_SUMS_SQL,
    "series_best_year": gold.SERIES_BEST_YEAR_SQL,
    "series_best_year_sql": gold.SERIES_BEST_YEAR_SQL,
    "best_year_latest_tie": gold.BEST_YEAR_LATEST_TIE_SQL,
    "best_year_all_ties": gold.BEST_YEAR_ALL_TIES_SQL,
    "current_values_upsert": revisions.CURRENT_VALUES_UPSERT_SQL,
    "values_as_of": revisions.VALUES_AS_OF_SQL,
    "revision_history": revisions.REVISION_HISTORY_SQL,
    "first_vs_latest_estimate": revisions.FIRST_VS_LATEST_ESTIMATE_SQL,
    "revision_magnitude_by_series": revisions.REVISION_MAGNITUDE_BY_SERIES_SQL,
    "release_diff": revisions.RELEASE_DIFF_SQL,
    "late_release_report": revisions.LATE_RELEASE_REPORT_SQL,
    "pending_preliminary_values": revisions.PENDING_PRELIMINARY_VALUES_SQL,
    "series_coverage": analytics.SERIES_COVERAGE_SQL,
    "quarter_over_quarter_change": analytics.QUARTER_OVER_QUARTER_CHANGE_SQL,
    "year_over_year_change": analytics.YEAR_OVER_YEAR_CHANGE_SQL,
    "rolling_four_quarter_mean": analytics.ROLLING_FOUR_QUARTER_MEAN_SQL,
    "rebase_index_to_year": analytics.REBASE_INDEX_TO_YEAR_SQL,
    "annual_average_check": analytics.ANNUAL_AVERAGE_CHECK_SQL,
    "pivot_quarters": analytics.PIVOT_QUARTERS_SQL,
    "sector_measure_rollup": analytics.SECTOR_MEASURE_ROLLUP_SQL,
    "sector_year_ranking": analytics.SECTOR_YEAR_RANKING_SQL,
    "longest_growth_streak": analytics.LONGEST_GROWTH_STREAK_SQL,
    "missing_quarters": analytics.MISSING_QUARTERS_SQL,
    "registry_span_mismatch": analytics.REGISTRY_SPAN_MISMATCH_SQL,
    "seasonal_pair_ratio": analytics.SEASONAL_PAIR_RATIO_SQL,
    "zscore_outliers": analytics.ZSCORE_OUTLIERS_SQL,
    "top_growth_series": analytics.TOP_GROWTH_SERIES_SQL,
    "series_linear_trend": analytics.SERIES_LINEAR_TREND_SQL,
    "registry_current_upsert": registry.REGISTRY_CURRENT_UPSERT_SQL,
    "registry_change_log": registry.REGISTRY_CHANGE_LOG_SQL,
    "unknown_codes_report": registry.UNKNOWN_CODES_REPORT_SQL,
    "code_lookup_conflicts": registry.CODE_LOOKUP_CONFLICTS_SQL,
    "unregistered_series": registry.UNREGISTERED_SERIES_SQL,
    "unused_registry_series": registry.UNUSED_REGISTRY_SERIES_SQL,
    "duplicate_observation_keys": lines.DUPLICATE_OBSERVATION_KEYS_SQL,
    "exact_duplicate_lines": lines.EXACT_DUPLICATE_LINES_SQL,
    "footnote_frequency": lines.FOOTNOTE_FREQUENCY_SQL,
    "discover_listing_files": acquisition.DISCOVER_LISTING_FILES_SQL,
    "extract_anchor_links": acquisition.EXTRACT_ANCHOR_LINKS_SQL,
    "build_download_manifest": acquisition.BUILD_DOWNLOAD_MANIFEST_SQL,
    "land_responses": acquisition.LAND_RESPONSES_SQL,
    "fetch_failure_summary": acquisition.FETCH_FAILURE_SUMMARY_SQL,
    "parse_landed_lines": acquisition.PARSE_LANDED_LINES_SQL,
    "series_vs_population": gold.SERIES_VS_POPULATION_SQL,
    "series_vs_population_sql": gold.SERIES_VS_POPULATION_SQL,
    "acquire_and_land": acquisition.ACQUIRE_AND_LAND_SQL,
    "publish_current_values_by_year": revisions.CURRENT_VALUES_UPSERT_SQL,
    "stream_current_values": revisions.CURRENT_VALUES_UPSERT_SQL,
    "stream_dedup_redeliveries": streams.DEDUPLICATED_LINES_SQL,
    "stream_late_line_routing": streams.LATE_LINE_ROUTING_SQL,
    "stream_daily_landing_counts": streams.DAILY_LANDING_COUNTS_SQL,
    "sector_hierarchy_paths": registry.SECTOR_HIERARCHY_PATHS_SQL,
    "refresh_all_layers": refresh.REFRESH_ROW_COUNTS_SQL,
    "parity_diff_gold": gold.PARITY_DIFF_GOLD_SQL,
    "listing_file_changes": acquisition.LISTING_FILE_CHANGES_SQL,
    "seasonal_factors": analytics.SEASONAL_FACTORS_SQL,
    "fill_missing_quarters": analytics.FILL_MISSING_QUARTERS_SQL,
    "downturn_episodes": analytics.DOWNTURN_EPISODES_SQL,
    "retract_release": revisions.RETRACT_RELEASE_SQL,
    "plan_next_downloads": acquisition.PLAN_NEXT_DOWNLOADS_SQL,
    "load_silver_with_audit": release_checks.LOAD_AUDIT_SQL,
    "withdrawn_observations": release_checks.WITHDRAWN_OBSERVATIONS_SQL,
    "release_completeness": release_checks.RELEASE_COMPLETENESS_SQL,
    "registry_label_history": registry.REGISTRY_LABEL_HISTORY_SQL,
    "latest_figures_bulletin": analytics.LATEST_FIGURES_SQL,
    "mirror_downloads": acquisition.FILE_VERSIONS_SQL,
    "best_year_history": gold.BEST_YEAR_HISTORY_SQL,
    "best_year_from_downloads": downloads.BEST_YEAR_FROM_DOWNLOADS_SQL,
    "profile_raw_tables": profile_sql(RAW_TABLES),
}
