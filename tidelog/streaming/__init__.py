"""The jobs as checkpointed Structured Streaming queries.

Each ``start_*`` function reads a folder of exported log files (or any
stream in the log envelope schema), writes its outputs, and returns the
running ``StreamingQuery``. Positions, state and committed output live in
the checkpoint folder, so a stopped query resumes without loss or repeats.
"""
