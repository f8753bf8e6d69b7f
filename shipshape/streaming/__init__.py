"""Structured Streaming jobs that keep manifest results current as records
arrive, with their progress and state kept below the shared checkpoint
folder so that a restart resumes without loss or double counting."""
