"""pagewise: incremental ingestion and reshaping of paged, wide drug-spending records on Spark.

The package lands a paged remote dataset as JSON page files, finds the files no run has
processed yet, unpivots wide per-year metrics into a typed long table, and merges it into a
versioned Parquet table in which every (drug, manufacturer, year) keeps its best row. Around that
core it offers reports over the merged table, landing-zone audits, data-quality checks,
streaming forms of the ingest, and approximate summaries. Everything is expressed with the
DataFrame, Python Data Source and Structured Streaming APIs.
"""

import sys

from pyspark import cloudpickle

from pagewise.spec import SPENDING, DatasetSpec

# Ship this package's functions and classes (pandas functions, Python Data Sources) to executors
# by value, so Python workers do not need the package installed or on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["SPENDING", "DatasetSpec"]
