"""ratemart: daily official exchange rates as Spark DataFrame jobs.

Dated XML snapshots and typed record batches become a raw rate table keyed by
(source_id, rate_date, char_code). From it the library derives a cleaned
staging layer, enriched change metrics, a currency dimension and a daily fact,
and checks all of them with reusable data-quality rules.

Every operator is a plain ``DataFrame -> DataFrame`` function; input and output
happen at the edges (``ratemart.sources``), so Catalyst plans each job as one
query and prunes columns and filters down to the Parquet scan.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "jobs"]
