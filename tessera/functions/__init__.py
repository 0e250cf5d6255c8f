"""Column expressions. Every function takes and returns pyspark Columns and
stays inside Spark's built-in expression set, so plans keep whole-stage codegen."""
