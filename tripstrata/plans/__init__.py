"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

They call the library's jobs and operators with fixed parameters. Queries that write output use a
new workspace under the shared directory and return the data read back from it.

Queries that can be expressed in SQL have an equivalent DuckDB statement of the same name in their
package. The tests compare the two results.
"""
