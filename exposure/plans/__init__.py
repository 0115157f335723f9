"""End-to-end jobs over a folder of raw input tables.

Each public function takes ``(spark, tables_dir)`` plus keyword parameters with
documented defaults, reads the raw tables it needs with explicit schemas, and
returns the result as a DataFrame. Jobs that maintain stored tables write
them below a fresh folder of the session's checkpoint root and return what
they read back.
"""
