"""Fixed record schemas of the ledger topics and their typed forms."""

from pyspark.sql import types as T

# Amount type of one transaction and of an account total.
AMOUNT = T.DecimalType(28, 6)
TOTAL = T.DecimalType(38, 6)

# A raw topic record as delivered: position, record time, key and payload text.
RAW_RECORD = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])

OFFSET_COMMIT = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("committed_offset", T.LongType()),
    T.StructField("commit_ts", T.TimestampType()),
    T.StructField("member_id", T.StringType()),
])

# Payload fields of a transaction, in the canonical order.
TXN_FIELDS = ("id", "companyId", "accountId", "debit", "credit")
# Payload fields of a published account total, in the canonical order.
ACCOUNT_FIELDS = ("ids", "companyId", "accountId", "debit", "credit")

# Decode statuses, in the order they are tested.
TOMBSTONE = "tombstone"
MALFORMED = "malformed"
UNKNOWN_FIELD = "unknown_field"
OUT_OF_RANGE = "amount_out_of_range"
MISSING_AMOUNT = "missing_amount"
OK = "ok"

# Statuses whose typed fields are kept, and those the count job counts.
TYPED_STATUSES = (OK, MISSING_AMOUNT, OUT_OF_RANGE)
COUNTED_STATUSES = TYPED_STATUSES
