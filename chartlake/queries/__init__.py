"""Predefined jobs over a data directory: a warehouse or a snapshot of `<table>.parquet` files.

Every public function in the subject modules takes a SparkSession and that directory, and returns
a DataFrame. The directory is never modified: jobs that write use a new scratch warehouse and
return the results read back from it.
"""

from datetime import datetime, timezone

# Default `as_of` reference time for ages and one-year lookback windows. It is fixed so that
# results are reproducible.
AS_OF = datetime(2025, 1, 14, tzinfo=timezone.utc)
