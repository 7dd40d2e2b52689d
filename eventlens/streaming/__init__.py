"""Structured Streaming forms of the jobs: checkpointed, restartable, with
sinks that tolerate a replayed micro-batch."""
