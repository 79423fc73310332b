"""moodstream: sentiment analytics over chat logs and status feeds on Spark.

Everything is expressed with DataFrames and Structured Streaming:

* ``functions``  -- Column -> Column building blocks (decoding, sentences, tokens,
  longest sentence, lexicon scoring).
* ``sources``    -- readers for archived topic records, landed feed lines and the
  rule tables.
* ``operators``  -- DataFrame -> DataFrame steps (counts, histograms, running
  totals, filters, message routing, status parsing).
* ``plans``      -- whole jobs over the tables, one function per job.
* ``streaming``  -- the same jobs as restartable Structured Streaming queries.
"""

__version__ = "0.1.0"
