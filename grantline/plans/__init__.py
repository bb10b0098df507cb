"""Jobs: curated-table builders, analytics, reports, audits and graph analyses.

Every job takes ``(spark, source, **params)``. ``source`` is either a folder of
raw bulk tables (``raw_*.parquet``), a folder of curated tables written by
``load_curated_tables``, or a ``Tables`` object; see ``plans.catalog``.
"""
