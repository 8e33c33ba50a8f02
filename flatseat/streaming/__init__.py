"""Structured Streaming jobs.

Each takes streaming DataFrames and returns a writer to stored tables; the caller sets the trigger.
Those tables are the only state, so executors hold nothing between micro-batches and data may arrive
arbitrarily late. Each writer has a companion (spark, data_dir) job that replays a data directory
through it, stopping and restarting the query partway through, and returns the final table.
"""
