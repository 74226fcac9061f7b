"""Connected groups against a sequential model, and accounts linked by their addresses."""

import random

import pytest

from eventide.operators.components import connected_components
from eventide.plans import logins


def groups_of(pairs):
    """Every node with the least node of its group."""
    least = {x: x for pair in pairs for x in pair}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


@pytest.mark.parametrize("shape", ["chain", "star", "random"])
def test_components(spark, shape):
    rng = random.Random(4)
    names = rng.sample(range(10_000), 300)
    pairs = {"chain": list(zip(names, names[1:])), "star": [(names[0], n) for n in names[1:]],
             "random": [(rng.randrange(400), rng.randrange(400)) for _ in range(180)]}[shape]
    # Made-up extra rows: a repeated pair, a pair the other way round, a loop and nulls.
    odd = [pairs[0], pairs[0][::-1], (20_000, 20_000), (None, 5), (None, None)]
    found = connected_components(spark.createDataFrame(pairs + odd, "a long, b long")).collect()
    want = groups_of([p for p in pairs if p[0] != p[1]])
    assert len(found) == len(want) and dict(map(tuple, found)) == want


def test_no_pairs(spark):
    assert connected_components(spark.createDataFrame([], "a string, b string")).count() == 0


def write_logins(spark, folder, rows):
    spark.createDataFrame(rows, "login_id long, user_id string, ip string, event_type string").selectExpr(
        "*", "timestamp_seconds(login_id) ts").write.parquet(str(folder / "login_events.parquet"))


def test_linked_accounts(spark, tmp_path):
    # Made-up logins: a and b share an address, b and c another; failures and null addresses link nobody.
    rows = [("a", "1", "success"), ("b", "1", "success"), ("b", "2", "success"), ("c", "2", "success"),
            ("c", "2", "success"), ("c", "4", "success"), ("d", "3", "success"), ("d", "1", "fail"), ("e", None, "success"), ("f", None, "success"),
            ("10", "9", "success"), ("9", "9", "success")]
    write_logins(spark, tmp_path, [(i, *r) for i, r in enumerate(rows)])
    found = sorted(map(tuple, logins.linked_accounts(spark, str(tmp_path)).collect()))
    assert found == [("10", "10", 2, 1), ("9", "10", 2, 1), *((u, "a", 3, 3) for u in "abc")]
