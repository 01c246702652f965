"""tremor: keyed accelerometer readings on Spark, in batch and streaming form.

Loads raw readings, routes them by participant, cuts each series into
ordered fixed-size chunks, ingests chunk and landing folders as
checkpointed streams, computes the vector magnitude of every reading and
compacts the results, all with the DataFrame and Structured Streaming APIs.
"""

__version__ = "0.1.0"
