"""Keeping all-time reports current as orders, lines and refunds arrive."""
