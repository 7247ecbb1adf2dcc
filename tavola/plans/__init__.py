"""The reports and cleaning jobs, one module per business area.

Each report is a function of DataFrames plus a ``run_<name>(spark, folder)``
form that reads the feeds; ``*_SQL`` constants restate reports in DuckDB SQL
for the tests.
"""
