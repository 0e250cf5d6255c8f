"""tessera: operational reporting and exploratory analysis on Spark DataFrames.

Layers:
  tessera.functions  - column expressions (text, time, numbers, business rules)
  tessera.operators  - DataFrame -> DataFrame operators (relational, ordered,
                       reshaping, profiling, statistics)
  tessera.sources    - table readers, payload flattening, report sinks, ingestion
  tessera.plans      - the reporting jobs built from the operators
  tessera.streaming  - streaming jobs and keyed upsert tables
"""

__version__ = "0.1.0"
