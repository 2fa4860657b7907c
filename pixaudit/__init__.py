"""pixaudit: audit labelled image and array datasets with Spark.

The package is a set of functions from DataFrame to DataFrame.  Sources turn
array archives, stored tables and delivery streams into DataFrames; operators
profile, validate, deduplicate, compare and score images; plans chain them into
the build, validate, export and train jobs.
"""

__version__ = "0.1.0"
