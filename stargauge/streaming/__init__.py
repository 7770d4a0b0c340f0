"""Streaming jobs. Each stores its tables and checkpoint in a subfolder of `output` named after the job.

By default a job processes all available data, stops and returns its table; the next run on the same
folder resumes from the checkpoint. With a trigger `interval`, such as '1 minute', it keeps running instead.
"""
