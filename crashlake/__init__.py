"""crashlake: road-accident analytics on Spark.

Cleans police crash extracts, snaps road points and crashes to map ways with a
distributed radius join, loads a star schema, profiles the road list and keeps
live frequency panels over the accident topic.  Everything is expressed with the
DataFrame API so Catalyst plans the work; Python runs only inside Arrow-batched
pandas UDFs where Spark has no built-in (Unicode folding).
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
