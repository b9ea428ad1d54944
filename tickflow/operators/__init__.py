"""DataFrame-to-DataFrame transformations.

There are two common inputs. *Bars* are cleaned daily bars, unique by ``symbol`` and
``trade_date``. The calendar bounds the rows per symbol, so a window partitioned by symbol is safe.
*Ticks* are trade events and can be arbitrarily skewed by symbol, so they are aggregated or
bucketed by time before any window function is applied.
"""
