"""strata: medallion-style ETL jobs on open-source Spark.

Raw landing files (XML, CSV, JSON, Parquet message envelopes) are ingested into
bronze tables, typed and checked into silver tables, and summarised into gold
tables.  Every job is expressed with the DataFrame API so that Catalyst plans
the scans, shuffles and joins; no row passes through Python in the hot path.
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans"]
