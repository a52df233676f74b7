"""serieslake: statistical time-series landing, cleaning and analysis on Apache Spark.

The package lands padded tab-delimited release files, a coded series registry,
code lookups and population JSON documents; types and validates them with named
data-quality rules; decodes codes into readable labels; and answers analytical
questions (best year per series, population statistics, revisions, coverage,
growth, acquisition health) as parameterised ``DataFrame -> DataFrame`` jobs.

Layout:

* ``sources``   -- readers for raw tables, delimited files and JSON documents; sinks.
* ``functions`` -- column expressions (trimming, strict number parsing, labels, HTML, JSON).
* ``operators`` -- reusable DataFrame operators (quality rules, decoding, latest-per-key,
  top-per-group, calendar arithmetic, parity diff, sized broadcast).
* ``plans``     -- the bronze / silver / gold datasets and the analyses built on them.
* ``streaming`` -- Structured Streaming forms of ingest, dedup, routing and merging.
* ``jobs``      -- one entry point per named job, taking ``(spark, base_dir)``.
"""

__version__ = "0.1.0"
