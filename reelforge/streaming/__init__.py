"""Structured Streaming jobs that incrementally update tables as files arrive in a directory.

Each job stores its checkpoint in ``output_dir`` next to its table. By default it processes the available
files and stops, and the next run resumes from the checkpoint. With ``follow`` it keeps
running. No job uses a watermark, so late data is processed like any other data.
"""
