"""Incremental jobs on Structured Streaming.

Each job reads new files of a landing folder as micro-batches (``Trigger.AvailableNow``
by default: process what is there, then stop), keeps its progress in a checkpoint
folder and writes every micro-batch's effect under its batch id in overwrite mode. A
batch that is replayed after a failure therefore replaces its own earlier output
instead of adding to it, so stopping and restarting neither loses nor repeats input.
"""
