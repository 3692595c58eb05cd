"""tidewater: batch and stream data-processing jobs written as Spark DataFrame code.

Subpackages:

* ``sources``   - readers and writers (tables, text, watched Parquet folders,
                  counting generators, JDBC and key-value list sinks).
* ``functions`` - Column expressions: Java-compatible tokenizers, strict
                  number parsing, time and report formatting.
* ``operators`` - DataFrame -> DataFrame operators: word counts, joins,
                  ranking, partitioning, routing, windows, event-time replay.
* ``streaming`` - Structured Streaming jobs and the finite-run helper.
* ``plans``     - end-to-end jobs over the named input tables, each a
                  function of (spark, data_dir) returning a DataFrame.
"""

from tidewater.session import build_session, checkpoint_root, shared_dir

__all__ = ["build_session", "checkpoint_root", "shared_dir"]
