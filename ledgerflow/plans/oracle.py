"""Expected-result SQL (DuckDB dialect) for the queries plain SQL can state exactly.

Each constant reads views named after the tables (``txn_records``,
``txn_change_records``, ``offset_commits``) and returns the same rows as the
Spark query of the same purpose.  Tests compare the two.
"""

# One row per record: export copies sharing a seq kept once.
READ_TOPIC_RECORDS = """
SELECT DISTINCT seq, "partition", "offset", ts, "key", "value" FROM txn_records
"""

# Every raw record logged with its key and value.
RAW_AUDIT = """
SELECT seq, "partition", "offset", "key", "value",
       'received = ' || coalesce("value", 'null') || ' with key ' || coalesce("key", 'null') AS message
FROM (SELECT DISTINCT seq, "partition", "offset", "key", "value" FROM txn_records)
"""

# Offset range, distinct offsets, missing offsets and export copies per partition.
PARTITION_OFFSET_GAPS = """
SELECT "partition", min("offset") AS first_offset, max("offset") AS last_offset,
       count(DISTINCT "offset") AS records,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing,
       count(*) - count(DISTINCT "offset") AS copies
FROM txn_records GROUP BY "partition"
"""

# The commit in force per group, topic and partition: last write wins.
RESUME_POINTS = """
WITH d AS (SELECT DISTINCT * FROM offset_commits),
r AS (SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                                   ORDER BY commit_ts DESC, committed_offset DESC) AS rn,
             count(*) OVER (PARTITION BY group_id, topic, "partition") AS commits
      FROM d)
SELECT group_id, topic, "partition", committed_offset, commit_ts, commits FROM r WHERE rn = 1
"""

# Backlog at the stop: end offset of each partition minus the resume point.
CONSUMER_LAG = f"""
WITH p AS ({RESUME_POINTS}),
e AS (SELECT 'ledger.txn' AS topic, "partition", max("offset") + 1 AS end_offset
      FROM txn_records GROUP BY "partition"
      UNION ALL
      SELECT 'ledger.txn-changes', "partition", max("offset") + 1
      FROM txn_change_records GROUP BY "partition")
SELECT p.group_id, p.topic, p."partition", p.committed_offset, e.end_offset,
       e.end_offset - p.committed_offset AS lag
FROM p LEFT JOIN e ON p.topic = e.topic AND p."partition" = e."partition"
"""

# Records the balance-counter group has not processed yet.
RECORDS_AFTER_COMMITS = f"""
WITH p AS ({RESUME_POINTS})
SELECT DISTINCT r.seq, r."partition", r."offset"
FROM txn_records r JOIN p ON p."partition" = r."partition"
WHERE p.group_id = 'balance-counter' AND p.topic = 'ledger.txn' AND r."offset" >= p.committed_offset
"""

# Last record of each non-null key, tombstones included.
COMPACT_CHANGE_TOPIC = """
WITH d AS (SELECT DISTINCT * FROM txn_change_records WHERE "key" IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY "key" ORDER BY seq DESC) AS rn FROM d)
SELECT seq, "partition", "offset", ts, "key", "value" FROM r WHERE rn = 1
"""
