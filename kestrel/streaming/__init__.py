"""Structured Streaming versions of the post-feed and camera-feed jobs."""
