"""Structured Streaming jobs: report files are processed once as they arrive, progress is
checkpointed, and every micro-batch write is idempotent so a replayed batch changes nothing."""
