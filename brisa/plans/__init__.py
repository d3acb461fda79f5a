"""Jobs: chains of operators that read inputs and write tables.

- ``refresh``: rebuild bronze, dimensions and facts from every raw file.
- ``incremental``: merge a day range into bronze and re-derive it in silver.
- ``gold``: the mart, the calendar and the data checks.
- ``daily``: backfill, the scheduled daily run, catch-up, restart and
  incremental-against-refresh comparison runs.
- ``steps``: running independent steps of a job together.
"""
