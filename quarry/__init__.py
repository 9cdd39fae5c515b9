"""quarry: data-engineering jobs and reports written with Spark DataFrames, SQL and
Structured Streaming. See the README for the package layout."""
