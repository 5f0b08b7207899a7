"""Column expressions. All run in the JVM and are independent of the session time zone.

The larger expressions are slow to construct, so callers build them once and reuse them.
"""
