"""Batch refresh of every layer, and year-partitioned publishing of current values.

``refresh_all_layers`` rebuilds the ten bronze, silver and gold datasets in
dependency order.  Each dataset is written as a new version and then made
current, and each later step reads the written upstream version, so a rerun
replaces rather than appends and a restart after a stop simply rewrites.

``publish_by_year`` keeps a year-partitioned folder in step with a table while
rewriting only the partitions whose content changed.  A per-year fingerprint
(row count and an order-free sum of row hashes) decides what changed.  A manifest
names the current folder of each year, so readers see the old state or the new
one, and a year that has no rows any more is gone from it.
"""

from __future__ import annotations

import datetime as _dt
import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from serieslake.plans import bronze, gold, silver
from serieslake.sources.sinks import publish, publish_table, read_published
from serieslake.sources.tables import PartedTable, TableStore

# Datasets in the order they are written, with their table comments.
COMMENTS = {
    "bronze_observations": "Landed observation lines: trimmed text, release file and ingest time.",
    "bronze_registry": "Landed series registry lines: trimmed text with lineage.",
    "bronze_lookups": "The five code lookups as (dim, code, name), bound by position.",
    "bronze_population": "One row per record of every valid population document.",
    "silver_observations": "Typed observations passing the drop rules; NULL values kept.",
    "silver_series": "Registered series with decoded codes and a readable label.",
    "silver_population": "Population records with a year and a positive population.",
    "gold_population_stats": "Mean, sample deviation and count of a nation's population.",
    "gold_series_best_year": "Per series, the year with the largest sum of quarterly values.",
    "gold_series_vs_population": "One series' value per year beside that year's population.",
}
DATASETS = list(COMMENTS)


Tables = dict[str, DataFrame]

# For each dataset: the tables it reads, and how it is made from them at an ingest time.
LAYERS: dict[str, tuple[list[str], Callable[[Tables, _dt.datetime], DataFrame]]] = {
    "bronze_observations": (["series_values", "releases"], lambda t, ts: bronze.land_observations(
        t["series_values"], t["releases"], ts)),
    "bronze_registry": (["series_registry"], lambda t, ts: bronze.land_registry(t["series_registry"], ts)),
    "bronze_lookups": (["code_lookups"], lambda t, ts: bronze.land_code_lookups(t["code_lookups"], ts)),
    "bronze_population": (["population_docs"], lambda t, ts: bronze.land_population(t["population_docs"], ts)),
    "silver_observations": (["bronze_observations"], lambda t, ts: silver.clean_observations(t["bronze_observations"])),
    "silver_series": (["bronze_registry", "bronze_lookups"], lambda t, ts: silver.describe_series(
        t["bronze_registry"], t["bronze_lookups"])),
    "silver_population": (["bronze_population"], lambda t, ts: silver.clean_population(t["bronze_population"])),
    "gold_population_stats": (["silver_population"], lambda t, ts: gold.population_range_stats(t["silver_population"])),
    "gold_series_best_year": (["silver_observations", "silver_series"], lambda t, ts: gold.series_best_year(
        t["silver_observations"], t["silver_series"])),
    "gold_series_vs_population": (["silver_observations", "silver_population"], lambda t, ts: gold.series_vs_population(
        t["silver_observations"], t["silver_population"])),
}
# One folder (table) per lookup dimension, readable together as the stacked lookups.
PARTITIONS = {"bronze_lookups": ["dim"]}


def refresh_all_layers(spark: SparkSession, raw: Tables, out_dir: str,
                       ingest_ts: _dt.datetime | None = None,
                       database: str | None = None) -> DataFrame:
    """Write all ten datasets under ``out_dir``; return (dataset, row_count) per dataset.

    With ``database``, each dataset is also registered as a commented catalog
    table ``<database>.<dataset>`` reading its current version.
    """
    ts = ingest_ts or _dt.datetime.now(_dt.timezone.utc)
    tables = dict(raw)
    for name, (_, make) in LAYERS.items():
        path, df = f"{out_dir}/{name}", make(tables, ts)
        if database:
            publish_table(df, path, f"{database}.{name}", COMMENTS[name], PARTITIONS.get(name))
        else:
            publish(df, path, PARTITIONS.get(name))
        tables[name] = read_published(spark, path, df.schema)
    return row_counts({name: tables[name] for name in LAYERS})


def contents(df: DataFrame) -> str:
    """A short text that two tables share when they hold the same rows in any order, ingest time aside."""
    row = F.xxhash64(*[F.col(f"`{c}`") for c in sorted(df.columns) if c != "_ingest_ts"])
    found = df.agg(F.count(F.lit(1)), F.sum(row.cast("decimal(38,0)")), F.bit_xor(F.xxhash64(row))).first()
    return "/".join(map(str, found))


def refresh_changed_layers(spark: SparkSession, raw: Tables, store: TableStore,
                           ingest_ts: _dt.datetime | None = None) -> DataFrame:
    """Rebuild only the datasets whose inputs changed since the last refresh into ``store``.

    A dataset that was rebuilt with the same rows leaves those that read it alone.  Returns
    (dataset, action, row_count).  What each dataset was made from is noted after it is written,
    so a refresh that was cut short goes on with the datasets that are left.
    """
    ts = ingest_ts or _dt.datetime.now(_dt.timezone.utc)
    tables, states, actions = dict(raw), {}, {}
    for name, (inputs, make) in LAYERS.items():
        for table in inputs:
            states[table] = states.get(table) or contents(tables[table])
        made_from = " ".join(states[table] for table in inputs)
        note = f"{name}_made_from"
        if store.has(note) and store.read(note).first()[0] == made_from:
            actions[name], tables[name] = "reused", store.read(name)
        else:
            actions[name] = "rebuilt"
            tables[name] = store.replace(name, make(tables, ts), PARTITIONS.get(name))
            store.replace(note, spark.createDataFrame([(made_from,)], "made_from string"))
    action = F.create_map(*[F.lit(x) for pair in actions.items() for x in pair])
    return row_counts({name: tables[name] for name in LAYERS}).select("dataset", action[F.col("dataset")].alias("action"), "row_count")


def row_counts(datasets: dict[str, DataFrame]) -> DataFrame:
    """(dataset, row_count) of each dataset."""
    counts = [df.agg(F.lit(name).alias("dataset"), F.count(F.lit(1)).alias("row_count"))
              for name, df in datasets.items()]
    return functools.reduce(DataFrame.unionByName, counts)


def year_fingerprints(df: DataFrame, part_col: str = "year") -> DataFrame:
    """Per partition value: row count and an order-independent hash of its rows."""
    row_hash = F.xxhash64(*[F.col(c) for c in df.columns])
    return df.groupBy(part_col).agg(F.count(F.lit(1)).alias("rows"),
                                    F.sum(row_hash.cast("decimal(38,0)")).alias("hash"))


def publish_by_year(df: DataFrame, path: str, part_col: str = "year") -> list[int]:
    """Bring the partitioned folder at ``path`` in line with ``df``; return years that changed."""
    spark = df.sparkSession
    # The rows feed both the fingerprints and the rewrite; keep them for both.
    df = df.persist()
    try:
        return _publish_by_year(spark, df, path, part_col)
    finally:
        df.unpersist()


def _publish_by_year(spark: SparkSession, df: DataFrame, path: str, part_col: str) -> list[int]:
    table = PartedTable(spark, path, part_col)
    fresh = year_fingerprints(df, part_col)
    old = table.side("fingerprints")
    changed_df = fresh if old is None else fresh.subtract(old).unionByName(old.subtract(fresh))
    # One row per calendar year: small and bounded, so it is read on the driver.
    changed = sorted(r[0] for r in changed_df.select(part_col).distinct().collect())
    if changed or old is None:
        table.replace(df.filter(F.col(part_col).isin(changed)), changed, fingerprints=fresh)
    return changed


def read_by_year(spark: SparkSession, path: str, columns: list[str], part_col: str = "year") -> DataFrame:
    """Read the published partitioned folder back with columns in ``columns`` order."""
    return PartedTable(spark, path, part_col).read().select(*columns)


# --- reference SQL (DuckDB dialect, over the raw tables) ---------------------------------------

def _refresh_counts_sql() -> str:
    from serieslake.plans import gold, population, silver
    sources = {
        "bronze_observations": "SELECT 1 FROM series_values",
        "bronze_registry": "SELECT 1 FROM series_registry",
        "bronze_lookups": "SELECT 1 FROM code_lookups",
        "bronze_population": population.LANDED_POPULATION_SQL,
        "silver_observations": silver.CLEAN_OBSERVATIONS_SQL,
        "silver_series": silver.DESCRIBE_SERIES_SQL,
        "silver_population": population.CLEAN_POPULATION_SQL,
        "gold_population_stats": population.POPULATION_RANGE_STATS_SQL,
        "gold_series_best_year": gold.SERIES_BEST_YEAR_SQL,
        "gold_series_vs_population": gold.SERIES_VS_POPULATION_SQL,
    }
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS dataset, count(*) AS row_count FROM ({sql}) t"
        for name, sql in sources.items())


# Row count of each refreshed dataset, as its own definition gives it.
REFRESH_ROW_COUNTS_SQL = _refresh_counts_sql()
