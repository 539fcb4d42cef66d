"""surco: a PySpark warehouse loader and analytics for crop-intention survey exports.

Raw survey exports (wide interview tables, multi-select answers written as
array text, plot and seed rosters, GPS JSON and a shared option store) are
cleaned, recoded, reshaped, checked against the warehouse contracts and loaded
insert-only, all with built-in Spark expressions.
"""

__version__ = "0.1.0"
