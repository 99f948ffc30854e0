"""Structured Streaming jobs: the insert rules and derived values kept current
as rows arrive. Each stream's final state equals its batch counterpart over
the same rows; restarting from the checkpoint resumes without losing or
repeating rows."""
