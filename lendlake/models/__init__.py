"""Jobs that train on historical data and are evaluated on a later period or on held-out books.

Each job writes its result to a table of the same name in the warehouse at `output`, along with a
single-row `NAME_quality` table of evaluation metrics. The metrics are also logged.
"""
