"""Structured Streaming jobs that process extract files as they arrive.

Records can arrive months late and must not be dropped, so these jobs use no watermarks. Each job
stores its checkpoint and outputs under one directory and resumes from there on restart.
"""
