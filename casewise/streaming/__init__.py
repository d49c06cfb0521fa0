"""Streaming jobs.

Each job processes all available files, stops, and returns its current output table. Rerun it with
the same ``output_dir`` to resume: checkpoints, state and models are stored in that directory, and
writes are idempotent when a batch is replayed after a failure.

Set ``every`` to a trigger interval, such as ``"5 minutes"``, to run a job until it is stopped.
"""
