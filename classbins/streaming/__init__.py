"""Structured Streaming jobs for binning, counting and refitting.

Each job stores its outputs and checkpoints under one directory. Its ``writers`` method returns
unstarted stream writers so the caller can choose the trigger. Restarting a job on the same
directory after a shutdown or crash preserves exactly-once semantics. Late rows are never dropped.
"""
