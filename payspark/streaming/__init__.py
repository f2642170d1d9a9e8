"""Structured Streaming jobs: request de-duplication and scoring, and insert ingestion.

All of them keep their progress and the keys already seen in a checkpoint, so a restart resumes
where the last committed micro-batch ended, with no loss and no duplicate.
"""
