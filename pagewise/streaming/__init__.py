"""Structured Streaming forms of the ingest, keep-best, counts, cursor and extract.

Every stream runs with a checkpoint under the session's shared checkpoint folder, consumes what is
present (available-now trigger) and stops; restarting with the same checkpoint resumes where it
stopped. Sinks are replay-safe: merges are keep-best (a total order) and counters are append-only
logs read back with max, so a micro-batch that runs twice changes nothing.
"""
