"""Business jobs: reports, cleansing pipelines, checks, warehouse loads and models.

Each module offers DataFrame-in, DataFrame-out functions, plus ``*_job``
functions that take ``(spark, source_dir)`` and read the source tables.
"""
