"""End-to-end jobs over the standard tables.

Each public function takes ``(spark, tables_dir, ...)`` and returns the
query's DataFrame without running it; ``run_*`` functions additionally write
their output (and quarantine) to folders given by the caller.
"""
