"""loanflow: loan-application analytics on Spark DataFrames and Structured Streaming.

Decodes application events, enriches them with customer profiles, flags risky
and suspected fraudulent applications, computes event-time metrics per channel
and segment, scores customers, and maintains the profile store and the
message topics around them. Every job is a DataFrame plan that runs the same
on a laptop and on a cluster.
"""

__version__ = "0.1.0"
