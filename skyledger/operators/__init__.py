"""DataFrame-to-DataFrame transformations.

All operators follow one rule to handle data skew. A city can be loaded any number of times, so its raw
row count is unbounded. Raw rows are therefore only aggregated, never windowed or joined by city alone.
*City-days* (see ``observations.city_days``) have one row per city and date, so the date range bounds
each city's partition size and a window by city is safe. Arguments named ``days`` must be city-days.
"""
