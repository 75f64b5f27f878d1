"""Structured Streaming jobs that resume from checkpoints and process batches idempotently."""
