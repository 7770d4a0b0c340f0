"""DataFrame-to-DataFrame transformations.

Many take *documents*: a DataFrame with a `tokens` column and other columns that together identify the row.
Those other columns, such as an id and a label, are passed through, so features never have to be
joined back to their labels.
"""
