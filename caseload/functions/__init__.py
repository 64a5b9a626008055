"""Row-level transformations for the feed's strings, timestamps and numbers.

Every function takes and returns Spark SQL expression strings, for use in `selectExpr`, `where` or
`functions.expr`. An expression built as a string needs one JVM call instead of one per node,
which keeps wide projections fast to build. All of them compile to built-in expressions, and
none depends on the session time zone or ANSI mode.
"""
