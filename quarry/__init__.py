"""quarry: Spark-native jobs for activity archives and retail ledgers.

The package is organised by layer:

* ``quarry.functions`` -- Column-level helpers (trimming, time parsing, hashing).
* ``quarry.sources`` -- readers and writers for raw text, '#' records, JSON lines.
* ``quarry.operators`` -- reusable DataFrame operators (joins, statistics,
  positional pairing, sampling, layout).
* ``quarry.plans`` -- end-to-end jobs built from the operators.
* ``quarry.streaming`` -- Structured Streaming versions of the incremental jobs.

Every public function takes DataFrames (or a session and paths) and returns a
DataFrame; nothing collects table data to the Spark driver.
"""

__version__ = "0.1.0"
