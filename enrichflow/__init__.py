"""enrichflow: enrich activity streams and tables from a self-filling verdict cache.

Activities arrive as keyed JSON records on a topic (Kafka or a folder of Parquet
files with the same envelope). Each activity names a web domain; a changelog of
domain verdicts (suspect or not) forms the lookup cache. Domains the cache does not
know are looked up at a reputation service, and the answers are written back to the
changelog so later activities hit. Every record ends in exactly one output:
enriched, dead-letter, retry or quarantine.

All work is expressed as Spark DataFrame plans. The same operators serve batch
backfills and Structured Streaming micro-batches.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
