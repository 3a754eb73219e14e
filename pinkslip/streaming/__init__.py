"""Tables maintained incrementally with Structured Streaming.

Events and their duplicates can arrive years late, so no query sets a watermark and late data is never dropped.
Each table matches its batch equivalent over the rows processed so far, regardless of micro-batch boundaries.
"""
