"""Column expressions that use only built-in Spark functions.

They never raise on invalid values, are independent of the session's ANSI mode, and support both
batch and streaming DataFrames.
"""
