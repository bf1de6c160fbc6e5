"""costlake: cloud-bill and cluster-usage cost analytics as Spark DataFrame jobs.

Sub-packages:

* ``sources``   – declared schemas, table readers and partitioned writers.
* ``functions`` – column expressions (label parsing, tag maps, dates, GPU names).
* ``operators`` – reusable DataFrame kernels (delivery selection, line dedupe,
  price-list resolution, proportional allocation).
* ``plans``     – the jobs: daily summaries, rating, distribution, attribution,
  reports, forecasts, data-quality checks and extracts.
* ``streaming`` – Structured Streaming versions of the incremental jobs.
"""

__all__ = ["session"]
