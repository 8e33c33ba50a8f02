"""Transforms that flatten stored messages into rows.

Each transform operates on a single message, so it needs no shuffle and also supports streaming.
Input columns that are not part of the message, such as `message_id`, pass through to every row.
"""
