"""eventlens: event-stream analytics as Spark DataFrame operators.

Every operator is a function from DataFrames to a DataFrame. Batch forms are
plain logical plans that Catalyst optimises; streaming forms run on
Structured Streaming with checkpointed state.
"""

__version__ = "0.1.0"
