"""Continuous jobs over Structured Streaming sources.

Every job is a ``foreachBatch`` handler over a replayable streaming source (files landing in a
folder, a table's change feed). Each handler writes its outputs under folders named by the
micro-batch id, a new one for each attempt; when a batch is replayed after a stop, the newest whole
attempt counts. A handler reads earlier output only from batches before its own. Together with the query's checkpoint,
which records which input each batch id covered, a restarted query therefore ends with the
outputs of an uninterrupted one: no input lost, none counted twice.
"""
