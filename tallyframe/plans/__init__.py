"""End-to-end jobs composed from the operators.

``tickets`` and ``shots`` read the typed tables; ``csv_jobs`` reads the raw
CSV exports. Table forms take ``(spark, tables_dir)``.
"""
