"""Spark jobs for rapid grocery delivery from small stores: stock lots with expiry, orders,
checkout, courier dispatch, ledgers, alerts and reports, as DataFrame and streaming jobs.

``larder.plans`` holds the runnable jobs, ``larder.operators`` the DataFrame operators
they compose, ``larder.sources`` schemas, reads and committed snapshots,
``larder.functions`` shared column rules and ordered helpers, and ``larder.streaming``
the continuous jobs.
"""
