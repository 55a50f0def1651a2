"""Structured Streaming versions of the ingest and aggregation jobs.

Each job reads files as they land in a source folder, keeps its progress in
a checkpoint folder and writes through ``foreachBatch`` sinks whose output
for a given batch id is always the same, so a batch replayed after a crash
overwrites its own earlier attempt instead of adding to it.  Stopping a job
and starting it again on the same checkpoint resumes where it stopped.
"""
