"""Named ledger queries: each takes (spark, base_dir) and returns a DataFrame.

``base_dir`` holds one Parquet table per topic dump (``txn_records.parquet``,
``txn_change_records.parquet``, ``account_total_records.parquet``,
``offset_commits.parquet``).
"""
