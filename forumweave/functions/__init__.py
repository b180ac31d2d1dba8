"""Column expressions that use only built-in Spark functions.

Most accept a column name or SQL expression and are implemented as a single SQL expression. This
requires one JVM call, whereas the equivalent chain of ``Column`` methods requires dozens.
"""
