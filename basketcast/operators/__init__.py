"""DataFrame-to-DataFrame transformations.

Most take ``events``: valid log rows already filtered to the relevant date range, as returned by
``events.filter_history``.
"""
