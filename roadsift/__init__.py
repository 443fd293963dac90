"""roadsift: Spark-native analysis of road-accident exports.

The package turns three police-reporting exports (accidents, vehicles, casualties) into tables:
data-quality reports, fatality rates, and an imbalanced fatal / non-fatal classification study
with five MLlib classifiers and k-means profiling. Every operator is a plain function over
DataFrames; the caller owns the SparkSession.

Sub-packages:

* ``sources``   - declared schemas, readers, CSV ingest with quarantine, versioned writers.
* ``functions`` - column expressions (keyed uniform draws, date/time parsing, key checks).
* ``operators`` - reusable DataFrame operators (joins, sampling, profiling, models, metrics).
* ``plans``     - the study's jobs and reports, each a function of (spark, base_path).
* ``streaming`` - Structured Streaming jobs over the accident delivery stream.
"""

__version__ = "0.1.0"
