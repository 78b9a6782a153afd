"""Generic DataFrame -> DataFrame operators.

They take column names, thresholds and lookup tables as parameters and know
nothing about a particular data set; ``targetlake.plans`` binds them to the
literacy tables.
"""
