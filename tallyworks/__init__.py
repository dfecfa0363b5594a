"""tallyworks: receivables, spend and cash analytics as Spark DataFrame operators.

Operators take DataFrames and return lazy DataFrames; the plans package wires them into
batch jobs that read a ledger folder and write layered outputs; the streaming package keeps
the same results current as rows arrive.
"""

__version__ = "0.1.0"
