"""End-to-end jobs of the form ``job(spark, folder) -> DataFrame``.

``folder`` holds the landing tables as Parquet (``datasets``, ``train_lines``,
``score_lines``, ``libsvm_lines``, ``model_specs``, ``selection_requests`` and
the shared ``embeddings``, ``labels`` and ``lineitem`` tables).  Modules named
``*_sql`` hold DuckDB statements that state what the jobs return; the tests
compare the two.
"""
