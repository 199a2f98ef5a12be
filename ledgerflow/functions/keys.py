"""Rendering of record keys as text.

Ids print in plain decimal; a null id prints as the four letters ``null``, so
``null#1010`` is a valid account key (``format_string`` does exactly that).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def account_key(company: str = "companyId", account: str = "accountId") -> Column:
    """``companyId#accountId``: the key of the window and account-book outputs."""
    return F.format_string("%s#%s", F.col(company), F.col(account))


def flush_key(company: str = "companyId", account: str = "accountId") -> Column:
    """``accountId#companyId``: the key of the flush job's account store."""
    return F.format_string("%s#%s", F.col(account), F.col(company))


def company_key(company: str = "companyId") -> Column:
    return F.col(company).cast("string")
