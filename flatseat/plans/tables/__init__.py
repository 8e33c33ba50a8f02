"""Jobs that produce flat tables.

Unless a job states otherwise, messages with duplicate or null transaction ids are included.
"""
