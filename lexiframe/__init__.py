"""lexiframe: batch and streaming analysis of text corpora on Spark DataFrames.

Subpackages:

* ``functions`` - column expressions: line layouts, tokenizers, renderers
* ``sources``   - landed-line readers, field projection, stop list, saved
  counts, text sinks and results kept by batch
* ``operators`` - tokenize, count, index and search, rank, cogroup, casts,
  genres, topics, sketches, reports
* ``plans``     - the corpus queries and analyses, end-to-end jobs and incremental merges
* ``streaming`` - the same results kept current while files land
"""
