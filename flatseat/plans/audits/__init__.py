"""Data quality audits of the feed, the messages and the effects of flattening them.

Unless noted otherwise, jobs include all messages, even with a duplicate or null transaction ID.
"""
