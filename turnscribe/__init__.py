"""turnscribe: speaker-attributed transcripts from recognizer output, built on Spark.

The package turns a corpus of recordings and the word-level output of an external
speech recognizer into utterance-level, speaker-attributed transcripts, and runs the
corpus jobs around that: audio profiling and downmixing, the versioned response
store, recognition bookkeeping, documents and transcript analytics.

Layout:

- ``functions``: column expressions shared by the jobs (whitespace stripping, terms,
  file names, WAV header and sample helpers used inside Arrow batches).
- ``sources``: table readers and writers (Parquet tables, the response store,
  named JSON documents, staged audio).
- ``operators``: DataFrame-to-DataFrame steps (runs, utterances, refinement, store
  routing, audio jobs, analytics).
- ``plans``: one function per job, ``job(spark, tables_dir, **params) -> DataFrame``,
  reading the tables and chaining operators.
- ``streaming``: Structured Streaming jobs over responses and words.
"""

import sys

from pyspark import cloudpickle

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

# Functions the jobs send to executors (Arrow batch functions, named-file writers,
# stream batch handlers) are pickled together with this package's code, so a cluster
# runs them without an installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
