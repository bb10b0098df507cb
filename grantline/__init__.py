"""grantline: patent bulk-data cleaning and analytics on Apache Spark.

The library turns the raw patent bulk tables (patents, applications, inventors,
assignees, locations, classifications and citations) into six curated tables and
answers analytic questions over them with Spark's DataFrame API.

Sub-packages:

* ``functions`` - column expressions (cleaning, names, dates, percentages).
* ``sources``   - raw readers (Parquet and tab-separated files) and sinks.
* ``operators`` - reusable DataFrame operators (ordered dedup, ranking, graphs).
* ``plans``     - the curated-table builders and every analytic job.
* ``streaming`` - Structured Streaming versions of the incremental loads.
"""

__version__ = "0.1.0"
