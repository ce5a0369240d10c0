"""Structured Streaming jobs: delivered files are loaded as they arrive, each exactly
once, with progress kept in a checkpoint folder so that a restart resumes."""
