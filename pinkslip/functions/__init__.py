"""Column expressions composed of built-in Spark functions.

All are independent of the session time zone and ANSI mode, and none raises on malformed input.
"""
