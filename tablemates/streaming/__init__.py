"""Streaming jobs that incrementally update tables as files arrive in the input tables' folders.

Each job takes a session, the input folder, an ``output_dir`` and a ``MicroBatchConfig``. It processes
all new input and returns its output table. When restarted with the same ``output_dir``, it resumes
where it left off. No job uses a watermark, because late rows must never be dropped.

Everything a micro-batch needs from earlier batches, the member list or the calendar is kept in Spark's state
store, so its cost is proportional to its own size. No job performs lookups against its growing output.
"""
