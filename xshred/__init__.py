"""xshred: turn large, dirty XML feeds into clean relational tables with Spark.

Documents are split into records in parallel (:mod:`xshred.operators.splitter`),
parsed with Spark's XML functions against declared or inferred schemas, and
shredded into linked parent and child tables from a JSON mapping or straight
from the schema (:mod:`xshred.operators.shred`).  Cleaning rules, quality
checks, Parquet and XML sinks and streaming ingestion build on the same
record DataFrames.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

# Ship the package's task-side helpers with each task by value, so Python
# workers do not need the package installed on their path.
register_pickle_by_value(sys.modules[__name__])

__all__ = ["__version__"]
__version__ = "0.1.0"
