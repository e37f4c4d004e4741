"""Web access-log and text analytics on Spark DataFrames.

Raw Common or Combined Log Format lines become a typed table; operators filter
it, count hits, total bytes, rank paths and clients, follow sessions and count
character n-grams of text.  Every operator is a ``DataFrame -> DataFrame``
function built from Spark's own expressions, so Catalyst plans and distributes
the work.
"""

__version__ = "0.1.0"
