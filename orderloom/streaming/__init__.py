"""Structured Streaming jobs that update tables incrementally as rows arrive.

Results do not depend on arrival order, batch boundaries or restarts. Corrections and duplicates can arrive
arbitrarily late, so there are no watermarks: late data is never dropped, and state is kept on disk in RocksDB.
"""
