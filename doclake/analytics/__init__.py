"""Reports over a chat service's collections: conversations, model calls, users and tickets.

The functions take collections as exported lines and deduplicate by ID, keeping the latest record.
"""
