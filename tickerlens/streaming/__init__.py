"""Structured Streaming ingest jobs over landing folders of Parquet files.

Each job reads a landing folder with the file source (oldest files first,
``maxFilesPerTrigger`` files per micro-batch), applies the same column
expressions as the batch readers, and writes with a checkpoint so that a
stopped job resumes where it left off and never writes a line twice.
"""
