"""Reporting jobs for prices, availability, the rule catalog and customer choice."""
