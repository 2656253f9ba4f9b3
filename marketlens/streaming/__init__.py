"""Structured Streaming jobs that update tables as pages, responses, requests and order lines arrive.

Each `*_writer` takes streaming DataFrames from any source and returns a writer with its checkpoint location set, ready
to start with any trigger. None uses a watermark: orders arrive weeks late and requests are redelivered, and nothing
may be dropped or double-counted. Each `stream_*` entry point runs its job on all available data in the source tables.
"""
