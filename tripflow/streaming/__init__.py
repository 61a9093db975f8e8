"""Structured Streaming jobs: file-by-file Bronze loads, continuous Silver, live demand and windowed counts."""
