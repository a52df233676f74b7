"""Column profiles of tables: missing, blank and distinct values, lengths and the commonest value."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DataType, IntegralType, StringType, TimestampType

#: Texts of more bytes are told apart by their SHA-256.
SHORT = 32
#: Places of a SHA-256 in hexadecimal digits.
DIGEST = 64


def _key(name: str, kind: DataType) -> Column:
    """A column's value, or a short text that differs where values do.

    A digest is followed by whether the value is blank (1 or 0) and by its length.
    """
    value = F.col(f"`{name}`")
    if isinstance(kind, BinaryType):
        return F.concat(F.sha2(value, 256), F.lit("0"), F.octet_length(value).cast("string"))
    if isinstance(kind, StringType):
        blank = (F.trim(value) == "").cast("int").cast("string")
        return F.when(F.octet_length(value) <= SHORT, value).otherwise(
            F.concat(F.sha2(value.cast("binary"), 256), blank, F.char_length(value).cast("string")))
    return value if isinstance(kind, (IntegralType, TimestampType)) else value.cast("string")


def _value_counts(table: str, df: DataFrame, name: str, kind: DataType) -> DataFrame:
    """How often each value of a column occurs, with its length and whether it is blank."""
    counts = df.groupBy(_key(name, kind).alias("key")).agg(F.count(F.lit(1)).alias("n"))
    key, length, blank = F.col("key"), F.lit(None), F.lit(False)
    if isinstance(kind, (BinaryType, StringType)):
        short = F.octet_length(key) <= SHORT
        length = F.when(short, F.char_length(key)).otherwise(F.substr(key, F.lit(DIGEST + 2)).cast("long"))
        blank = F.when(short, F.trim(key) == "").otherwise(F.substr(key, F.lit(DIGEST + 1), F.lit(1)) == "1")
    return counts.select(F.lit(table).alias("table_name"), F.lit(name).alias("column_name"), key.isNotNull().alias("known"),
                         length.cast("long").alias("length"), F.coalesce(blank, F.lit(False)).alias("blank"), "n")


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """One row for each column of each table, also of empty ones.

    Each column is read and counted on its own.  Equal values are counted before they are
    shuffled, and long ones travel as digests, so neither a value that fills most rows nor a
    table of documents is a burden.
    """
    columns = [(name, c) for name, df in tables.items() for c in df.columns]
    counts = reduce(DataFrame.union, [_value_counts(name, df, f.name, f.dataType)
                                      for name, df in tables.items() for f in df.schema.fields])
    spark = counts.sparkSession
    none = spark.createDataFrame(columns, "table_name string, column_name string").withColumn("n", F.lit(0).cast("long"))
    known = F.coalesce("known", F.lit(False))
    total = lambda where: F.coalesce(F.sum(F.when(where, F.col("n"))), F.lit(0).cast("long"))
    return counts.unionByName(none, allowMissingColumns=True).groupBy("table_name", "column_name").agg(
        F.sum("n").alias("row_count"), total(~known).alias("null_count"), total(F.col("blank")).alias("blank_count"),
        F.count_if(known).alias("distinct_count"),
        F.coalesce(F.max(F.when(known, F.col("n"))), F.lit(0).cast("long")).alias("top_count"),
        F.min("length").alias("min_length"), F.max("length").alias("max_length"))


def profile_sql(tables: dict[str, list[str]], binary: frozenset[str] = frozenset({"content"})) -> str:
    """Reference SQL (DuckDB dialect) of the profile; ``binary`` names the columns that hold bytes."""
    def one(table: str, column: str) -> str:
        length = (f"octet_length({column})" if column in binary else
                  f"CASE WHEN typeof({column}) = 'VARCHAR' THEN length(CAST({column} AS VARCHAR)) END")
        blank = "false" if column in binary else f"typeof({column}) = 'VARCHAR' AND trim(CAST({column} AS VARCHAR), ' ') = ''"
        return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
       count(*) - count({column}) AS null_count, count(*) FILTER (WHERE {blank}) AS blank_count,
       count(DISTINCT {column}) AS distinct_count,
       coalesce((SELECT max(n) FROM (SELECT count({column}) AS n FROM {table} GROUP BY {column}) g), 0) AS top_count,
       min({length}) AS min_length, max({length}) AS max_length
FROM {table}"""
    return "\nUNION ALL\n".join(one(table, column) for table, columns in tables.items() for column in columns)
