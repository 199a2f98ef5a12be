"""Record-at-a-time models of the ledger rules, used as brute-force oracles."""

import json
import re
from decimal import Decimal, InvalidOperation

FIELDS = ("id", "companyId", "accountId", "debit", "credit")
LONG_MIN, LONG_MAX = -(2 ** 63), 2 ** 63 - 1


class Num(str):
    """A JSON number token, kept as its text."""


def _raise(token):
    raise ValueError(token)


_DECODER = json.JSONDecoder(parse_float=Num, parse_int=Num, parse_constant=_raise,
                            object_pairs_hook=list)


def _id(v):
    if v is None:
        return True, None
    if isinstance(v, Num):
        n = int(Decimal(v)) if not re.fullmatch(r"-?\d+", v) else int(v)
    elif isinstance(v, str) and re.fullmatch(r"[+-]?\d+", v):
        n = int(v)
    else:
        return False, None
    return (LONG_MIN <= n <= LONG_MAX), n if LONG_MIN <= n <= LONG_MAX else None


def _amount(v):
    if v is None:
        return True, None
    if isinstance(v, (Num, str)) and re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", v):
        try:
            return True, Decimal(v)
        except InvalidOperation:
            return False, None
    return False, None


def _fits(d):
    if d is None or d == 0:
        return True
    return d.normalize().as_tuple().exponent >= -6 and abs(d) < Decimal(10) ** 22


def decode(value):
    """(status, id, companyId, accountId, debit, credit) of one payload."""
    none = (None,) * 5
    if value is None:
        return ("tombstone", *none)
    text = value.lstrip(" \t\n\r")
    if re.match(r"null([^A-Za-z0-9_$]|$)", text, re.S):
        return ("tombstone", *none)
    if not text.startswith("{"):
        return ("malformed", *none)
    try:
        pairs, _ = _DECODER.raw_decode(text)
    except ValueError:
        return ("malformed", *none)
    obj = dict(pairs)
    parsed = {}
    for f in ("id", "companyId", "accountId"):
        ok, parsed[f] = _id(obj.get(f))
        if not ok:
            return ("malformed", *none)
    for f in ("debit", "credit"):
        ok, parsed[f] = _amount(obj.get(f))
        if not ok:
            return ("malformed", *none)
    if set(obj) - set(FIELDS):
        return ("unknown_field", *none)
    fits = {f: _fits(parsed[f]) for f in ("debit", "credit")}
    if not all(fits.values()):
        status = "amount_out_of_range"
    elif parsed["debit"] is None or parsed["credit"] is None:
        status = "missing_amount"
    else:
        status = "ok"
    return (status, parsed["id"], parsed["companyId"], parsed["accountId"],
            parsed["debit"] if fits["debit"] else None,
            parsed["credit"] if fits["credit"] else None)


def replay_changes(records, hold_ms=60_000, on_broken="delete"):
    """Walk change records in seq order the way the account-book job does.

    ``records``: (seq, ts_ms, key, value) with one row per seq.  Returns
    (accounts, updates, releases, history): final totals per account, the totals
    after each change per touched account, the throttle's releases and the
    change classification per keyed record.
    """
    live, accounts, updates, releases, history, versions = {}, {}, [], [], {}, {}
    held, clock = {}, None
    for seq, ts, key, value in sorted(records):
        status, i, c, a, d, cr = decode(value)
        broken = status in ("malformed", "unknown_field")
        if broken and on_broken == "fail":
            break
        if key is None:
            continue
        versions[key] = versions.get(key, 0) + 1
        old = live.get(key)
        if status == "ok":
            new = (i, c, a, d, cr)
            change = "insert" if old is None else (
                "update" if (old[1], old[2]) == (c, a) else "move")
        elif status == "tombstone" or broken and on_broken == "delete":
            new, change = None, ("delete" if old is not None else "noop")
        else:
            history[seq] = ("noop", versions[key])
            continue
        history[seq] = (change, versions[key])
        if old is None and new is None:
            continue
        touched = []
        if old is not None:
            ids, deb, cre = accounts[(old[1], old[2])]
            ids.remove(old[0])
            accounts[(old[1], old[2])] = (ids, deb - old[3], cre - old[4])
            touched.append((old[1], old[2]))
        if new is not None:
            ids, deb, cre = accounts.get((c, a), ([], 0, 0))
            accounts[(c, a)] = (ids + [i], deb + d, cre + cr)
            touched.append((c, a))
            live[key] = new
        else:
            del live[key]
        for acct in dict.fromkeys(touched):
            ids, deb, cre = accounts[acct]
            updates.append((seq, acct, (list(ids), deb, cre)))
            value_now = (list(ids), deb, cre)
            if acct in held:
                held[acct] = (held[acct][0], value_now)
            else:
                held[acct] = (ts + hold_ms, value_now)
        clock = ts if clock is None else max(clock, ts)
        for acct in [k for k, (deadline, _) in held.items() if deadline <= clock]:
            releases.append((seq, acct, held.pop(acct)[1]))
    return accounts, updates, releases, history


def replay_transactions(records, size_ms=60_000, grace_ms=5_000, period_ms=300_000):
    """Walk ok transactions in seq order: stream time, the window job and the
    flush job.  ``records``: (seq, ts_ms, value) with one row per seq."""
    ok = []
    for seq, ts, value in sorted(records):
        status, i, c, a, d, cr = decode(value)
        if status == "ok":
            ok.append((seq, ts, i, c, a, d, cr))
    clock, clocks, late, kept = None, {}, {}, {}
    flush_totals, updates = {}, {}
    for seq, ts, i, c, a, d, cr in ok:
        clock = ts if clock is None else max(clock, ts)
        clocks[seq] = clock
        start = ts - ts % size_ms
        if start + size_ms + grace_ms <= clock:
            late[seq] = clock - (start + size_ms + grace_ms)
        else:
            ids, deb, cre = kept.get((start, c, a), ([], 0, 0))
            kept[(start, c, a)] = (ids + [i], deb + d, cre + cr)
        period = clock // period_ms
        key = f"{'null' if a is None else a}#{'null' if c is None else c}"
        ids, deb, cre = flush_totals.get((period, key), ([], 0, 0))
        flush_totals[(period, key)] = (ids + [i], deb + d, cre + cr)
        updates[seq] = (key, flush_totals[(period, key)])
    final = clock
    closed = {k: v for k, v in kept.items() if k[0] + size_ms + grace_ms <= final}
    still_open = {k: v for k, v in kept.items() if k[0] + size_ms + grace_ms > final}
    last_period = final // period_ms
    flushes = {((p + 1) * period_ms, k): v for (p, k), v in flush_totals.items()
               if p < last_period}
    drains = {k: v for (p, k), v in flush_totals.items() if p == last_period}
    return {"clocks": clocks, "late": late, "closed": closed, "open": still_open,
            "flushes": flushes, "drains": drains, "updates": updates}
