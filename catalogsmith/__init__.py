"""catalogsmith: build product and service catalogs from stored crawls with Spark.

The library turns stored HTTP responses (a JSON directory API, its bulk line
export, and four HTML page layouts) into service records of one shared shape,
merges repeated listings, appends hand-curated records, validates published
catalog files and keeps a combined tag vocabulary. Every step is a DataFrame
transformation, so the same code runs on a laptop and on a cluster.

Sub-packages:

- ``sources``    readers for the stored tables, per-source configuration,
                 effective pages and catalog file versions
- ``functions``  column expressions for keys, names, URLs and text, plus the
                 per-page HTML helpers that run inside Arrow tasks
- ``operators``  extraction, filtering, lookups, merging, record assembly,
                 validation and publishing
- ``plans``      the catalog job of every source, the refresh entry point and
                 reports over crawls and catalogs
- ``streaming``  Structured Streaming versions of the ingest and refresh jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
