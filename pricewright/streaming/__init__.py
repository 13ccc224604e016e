"""Incremental streaming versions of the batch jobs.

Each job is a micro-batch handler. It runs the same operators as its batch counterpart and
commits each batch to a stored table under its batch ID, so a restart neither loses nor
duplicates rows. No watermark is used, so late-arriving rows are always processed.
"""
