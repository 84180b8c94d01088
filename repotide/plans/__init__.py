"""Jobs: each reads the landed tables from a folder and returns its result.

Every job takes `(spark, folder)`, where `folder` holds the landed tables as
`<name>.parquet`, and composes operators into one declarative plan that
Catalyst optimizes end to end.
"""
