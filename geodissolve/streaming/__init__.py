"""Streaming jobs: keep products current as holdings arrive."""
