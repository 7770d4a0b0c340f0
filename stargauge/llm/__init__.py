"""Training data preparation for language models: extraction, filtering, deduplication, formatting and packing.

Operators take DataFrames and read only their documented columns, so extra columns never conflict with internal
ones. `queries` applies each operator to a directory of tables. The rest of the library does not depend on this package.
"""
