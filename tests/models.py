"""Small sequential models of the stateful operators, written as the plain
per-event loops they describe, to check the set-based Spark plans."""

from __future__ import annotations

from collections import defaultdict


def rising_alerts_model(rows, duration_us=1_000_000):
    """rows: (key, t_us, tiebreak, value). Returns sorted (key, alert_us)."""
    by_key = defaultdict(list)
    for k, t, tb, v in rows:
        if v is not None:
            by_key[k].append((t, tb, v))
    out = []
    for k, evs in by_key.items():
        evs.sort(key=lambda e: (e[0], e[1]))
        prev, deadline = None, None
        for t, _, v in evs:
            if deadline is not None and deadline <= t:
                out.append((k, deadline))
                deadline = None
            if prev is None or v < prev:
                deadline = None
            elif v > prev and deadline is None:
                deadline = t + duration_us
            prev = v
        if deadline is not None:
            out.append((k, deadline))
    return sorted(out)


def reconcile_model(pays, recs, tol_us=5_000_000):
    """pays: (tx, event_id, t_us); recs: (tx, channel, t_us).
    Returns sorted (status, tx, pay_event_id, pay_t, receipt_t, channel)."""
    by_tx = defaultdict(list)
    for tx, eid, t in pays:
        by_tx[tx].append((t, 0, eid, None))
    for tx, ch, t in recs:
        by_tx[tx].append((t, 1, None, ch))
    out = []

    def report(status, tx, e, other=None):
        p = e if e[1] == 0 else other
        r = e if e[1] == 1 else other
        out.append((status, tx, p[2] if p else None, p[0] if p else None,
                    r[0] if r else None, r[3] if r else None))

    for tx, evs in by_tx.items():
        evs.sort(key=lambda e: (e[0], e[1], e[2] if e[2] is not None else -1, e[3] or ""))
        slot = None
        for e in evs:
            if slot is not None and e[0] > slot[0] + tol_us:
                report("unmatched_payment" if slot[1] == 0 else "unmatched_receipt", tx, slot)
                slot = None
            if slot is not None and slot[1] != e[1]:
                report("matched", tx, e, slot)
                slot = None
            elif slot is not None:
                report("superseded", tx, slot)
                slot = e
            else:
                slot = e
        if slot is not None:
            report("unmatched_payment" if slot[1] == 0 else "unmatched_receipt", tx, slot)
    return sorted(out, key=lambda r: tuple((x is None, x) for x in r))
