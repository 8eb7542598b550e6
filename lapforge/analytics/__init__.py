"""Race analytics.

Unless documented otherwise, ``laps`` holds current laps: one row per race, driver and lap number.
It may be scanned several times, so pass the stored table or a materialized DataFrame.

Partitions by race and driver are bounded by the race length, so they use plain window functions. Partitions
that grow with the number of drivers or races are handled by :mod:`lapforge.operators`.
"""
