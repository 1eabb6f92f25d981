"""Table builders and reports composed from the generic operators.

Each builder takes DataFrames and returns a DataFrame; nothing here runs an action.  Where a result can
be stated in SQL, the module carries that SQL (DuckDB dialect, over views named like the input tables)
as a constant beside the builder, and the tests compare the two.
"""
