"""The mapped copy and the retirement audit as restartable Structured Streaming jobs."""
