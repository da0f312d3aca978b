"""Structured Streaming jobs. Each resumes from its own checkpoint without data loss or duplicates."""
