"""Report plans: each function takes log DataFrames and returns a report DataFrame with no action.

Each module also offers ``*_job(spark, root)`` functions that read a log store
folder and run one report with its default parameters.
"""
