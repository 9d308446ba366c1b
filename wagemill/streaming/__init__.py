"""Structured Streaming jobs over landed responses and staged records.

Responses can be duplicated or arrive days late, and none may be lost, so no stream uses a
watermark. Instead, state rows are kept small and stored in RocksDB. Every sink is idempotent, so a
stream resumes from its checkpoint without losing or duplicating rows.
"""
