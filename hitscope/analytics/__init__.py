"""Business analytics, implemented as DataFrame transformations.

An argument named ``listings`` holds raw rows, in which a track appears once per genre that lists it. An argument named
``tracks`` holds one row per track, as returned by ``catalog.deduplicate``.
"""
