"""Streaming and incremental maintenance of match state and live standings."""
