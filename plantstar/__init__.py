"""plantstar: an equipment-telemetry warehouse built on Spark DataFrames.

The library profiles raw sensor tables from four kinds of equipment (a milling
machine, a truck fleet, train air compressors and industrial pumps), loads them
into a star schema with shared equipment and hourly calendar dimensions, checks
their integrity, merges three of the facts into one labelled feature table and
runs failure analytics over it.

Layout:

- ``config``      constants every job shares (calendar range, source presets, seeds)
- ``functions``   column expressions (parsing, keys, flags, labels)
- ``sources``     raw readers (parquet, CSV, JDBC) with declared schemas
- ``operators``   DataFrame -> DataFrame building blocks
- ``plans``       end-to-end jobs: loads, unification, warehouse lifecycle
- ``streaming``   Structured Streaming versions of the loads
"""

__version__ = "0.1.0"
