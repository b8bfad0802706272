"""Structured Streaming jobs that process incoming files and publish their tables after every micro-batch.

Each job processes all available files and returns its current result. Rerunning it with the same
``output_dir`` resumes where it stopped. No job sets a watermark: the dates in the data are entered
manually, so a single mistyped year would cause every valid row to be treated as late data.
"""
