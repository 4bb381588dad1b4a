"""Streaming jobs that update tables as behaviour log files arrive.

Events may arrive arbitrarily late and must still be counted, so these jobs do not use a watermark,
which would drop them. Each micro-batch writes its output under its batch ID, so a batch replayed
after a failure overwrites its earlier output instead of duplicating it.

By default, a job processes the available files and returns its table. A rerun with the same
``output_dir`` processes only new files. Use ``Pace`` to run it continuously.
"""
