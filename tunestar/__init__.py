"""tunestar: a Spark-native warehouse for music-streaming activity logs.

The package loads raw app log lines and song metadata documents into typed
staging tables, derives a star schema (a songplays fact with users, songs,
artists and time dimensions), audits it and answers reporting, activity,
catalog-quality, graph, learning and streaming questions over it.  Every job
is expressed with DataFrames and built-in Spark SQL functions so that
Catalyst plans it and the work is spread over the cluster.

Sub-packages:

* ``sources``    readers and JSON loaders for raw inputs
* ``functions``  column expressions (time parts, type checks, text helpers)
* ``operators``  reusable DataFrame operators (star builders, dense ids,
                 skew-safe sequencing, top-k, graphs, sketches)
* ``plans``      jobs: pipeline steps, reports, activity and catalog analytics
* ``streaming``  Structured Streaming jobs over landed log files
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
