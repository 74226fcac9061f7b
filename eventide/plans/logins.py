"""Login monitoring over ``login_events(login_id, user_id, ip, event_type, ts)``:
repeated failures (two or three adjacent attempts) within ten seconds, and
the running list of a user's addresses.

Attempts of a user are ordered by (ts, login_id); any attempt in between,
whatever its type, breaks a match. Only the exact text 'fail' is a failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.timecols import duration_us
from eventide.operators.components import connected_components
from eventide.operators.patterns import consecutive_pattern, running_list
from eventide.operators.watermarks import keyed_running_before
from eventide.sources.tables import read_table

FAIL = "fail"
ORDER = ["ts", "login_id"]


def _logins(spark, folder):
    return read_table(spark, folder, "login_events")


def login_fail_pairs(spark: SparkSession, folder: str, within="10 seconds") -> DataFrame:
    m = consecutive_pattern(_logins(spark, folder), "user_id", ORDER,
                            [F.col("event_type") == FAIL] * 2, within, carry=["login_id"])
    return m.select("user_id", F.col("stage1_login_id").alias("first_login_id"),
                    "login_id", "ip", "event_type", "ts")


def login_fail_triples(spark: SparkSession, folder: str, within="10 seconds") -> DataFrame:
    m = consecutive_pattern(_logins(spark, folder), "user_id", ORDER,
                            [F.col("event_type") == FAIL] * 3, within, carry=["login_id"])
    return m.select("user_id", F.col("stage1_login_id").alias("first_login_id"),
                    F.col("stage2_login_id").alias("second_login_id"), "login_id", "ip", "ts")


def login_ip_history(spark: SparkSession, folder: str) -> DataFrame:
    hist = running_list(_logins(spark, folder), "user_id", ORDER, "ip", "ips")
    return hist.select("login_id", "user_id", "ips")


def login_attack_incidents(spark: SparkSession, folder: str, within="10 seconds") -> DataFrame:
    """Runs of two or more adjacent failures of a user, each less than ``within`` after
    the one before, and whether a success followed as quickly."""
    rows = _logins(spark, folder).withColumn("failed", F.coalesce(F.col("event_type") == FAIL, F.lit(False)))
    here = F.struct("ts", "login_id", "failed", "event_type")
    near = keyed_running_before(rows, "user_id", "ts", ORDER, maxima={"before": here})
    near = keyed_running_before(near, "user_id", "ts", ORDER, minima={"after": here}, descending=True)

    def soon(earlier, later):
        return F.unix_micros(later) - F.unix_micros(earlier) < duration_us(within)

    goes_on = F.coalesce(F.col("failed") & F.col("before.failed") & soon("before.ts", "ts"), F.lit(False))
    entered = F.coalesce((F.col("after.event_type") == "success") & soon("ts", "after.ts"), F.lit(False))
    marked = near.withColumn("goes_on", goes_on).withColumn("entered", entered)
    begins = F.when(~F.col("goes_on"), F.struct("ts", "login_id"))
    runs = keyed_running_before(marked, "user_id", "ts", ORDER, maxima={"begun": begins}).where("failed")
    first = F.when(F.col("goes_on"), F.col("begun")).otherwise(F.struct("ts", "login_id"))
    return (runs.groupBy("user_id", first.alias("first"))
            .agg(F.max(F.struct("ts", "login_id", "entered")).alias("last"), F.count("*").alias("failures"),
                 F.count_distinct("ip").alias("addresses"))
            .where("failures > 1")
            .select("user_id", F.col("first.login_id").alias("first_login_id"), F.col("first.ts").alias("start_ts"),
                    F.col("last.ts").alias("end_ts"), "failures", "addresses",
                    F.col("last.entered").alias("broken_in")))


def first_logins(attempts: DataFrame) -> DataFrame:
    """The ``first`` success (ts, login_id) of every user from each address."""
    return attempts.where("event_type = 'success' AND ip IS NOT NULL").groupBy("user_id", "ip").agg(
        F.min(F.struct(*ORDER)).alias("first"))


def account_takeovers(attempts: DataFrame, within="10 seconds", also: list[str] | None = None) -> DataFrame:
    """Logins that succeed right after two failures, all within less than ``within``, and
    whether the user ever logged in from that address before; with the columns ``also``."""
    kinds = [F.col("event_type") == kind for kind in (FAIL, FAIL, "success")]
    found = consecutive_pattern(attempts, "user_id", ORDER, kinds, within, carry=["login_id"])
    seen = first_logins(attempts).select(F.col("user_id").alias("_user"), F.col("ip").alias("_ip"), "first")
    known = F.coalesce(F.col("first") < F.struct(*ORDER), F.lit(False))
    return found.join(seen, F.col("user_id").eqNullSafe(F.col("_user")) & (F.col("ip") == F.col("_ip")), "left").select(
        "user_id", F.col("stage1_login_id").alias("first_login_id"), "login_id", "ip", "ts",
        known.alias("known_address"), *(also or []))


def linked_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Users who logged in from the same addresses, directly or through other users.

    Each address ties its users to the least of them, so a shared one gives no more pairs
    than it has users."""
    used = _logins(spark, folder).where("event_type = 'success' AND ip IS NOT NULL").select("user_id", "ip").distinct()
    hosts = used.groupBy("ip").agg(F.min("user_id").alias("first_user"))
    groups = connected_components(used.join(hosts, "ip").select("user_id", "first_user"))
    members = groups.select(F.col("node").alias("user_id"), F.col("component").alias("group_id"))
    # All users of an address are in one group, so its least user stands for it.
    addresses = hosts.join(members, F.col("first_user") == F.col("user_id")).groupBy("group_id").agg(
        F.count("*").alias("addresses"))
    sizes = members.groupBy("group_id").agg(F.count("*").alias("users"))
    return members.join(sizes.join(addresses, "group_id"), "group_id").select(
        "user_id", "group_id", "users", "addresses")


_ORDERED = """
SELECT *, lag(event_type, 1) OVER w AS t1, lag(event_type, 2) OVER w AS t2,
       lag(login_id, 1) OVER w AS id1, lag(login_id, 2) OVER w AS id2,
       lag(ts, 1) OVER w AS ts1, lag(ts, 2) OVER w AS ts2
FROM login_events WINDOW w AS (PARTITION BY user_id ORDER BY ts, login_id)
"""

LOGIN_FAIL_PAIRS_SQL = f"""
SELECT user_id, id1 AS first_login_id, login_id, ip, event_type, ts AT TIME ZONE 'UTC' AS ts
FROM ({_ORDERED}) WHERE event_type = 'fail' AND t1 = 'fail' AND ts - ts1 < INTERVAL 10 SECOND
"""

LOGIN_FAIL_TRIPLES_SQL = f"""
SELECT user_id, id2 AS first_login_id, id1 AS second_login_id, login_id, ip,
       ts AT TIME ZONE 'UTC' AS ts
FROM ({_ORDERED})
WHERE event_type = 'fail' AND t1 = 'fail' AND t2 = 'fail' AND ts - ts2 < INTERVAL 10 SECOND
"""

LOGIN_IP_HISTORY_SQL = """
SELECT login_id, user_id,
       list(ip) OVER (PARTITION BY user_id ORDER BY ts, login_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ips
FROM login_events
"""

ACCOUNT_TAKEOVERS_SQL = f"""
SELECT o.user_id, id2 AS first_login_id, o.login_id, o.ip, o.ts AT TIME ZONE 'UTC' AS ts,
       EXISTS (SELECT 1 FROM login_events e WHERE e.user_id = o.user_id AND e.ip = o.ip AND e.event_type = 'success'
               AND (e.ts < o.ts OR e.ts = o.ts AND e.login_id < o.login_id)) AS known_address
FROM ({_ORDERED}) o
WHERE event_type = 'success' AND t1 = 'fail' AND t2 = 'fail' AND ts - ts2 < INTERVAL 10 SECOND
"""

LOGIN_ATTACK_INCIDENTS_SQL = """
WITH o AS (SELECT *, event_type IS NOT DISTINCT FROM 'fail' AS failed,
                  lag(event_type) OVER w AS t1, lag(ts) OVER w AS ts1,
                  lead(event_type) OVER w AS t2, lead(ts) OVER w AS ts2
           FROM login_events WINDOW w AS (PARTITION BY user_id ORDER BY ts, login_id)),
r AS (SELECT *, sum(CASE WHEN failed AND t1 = 'fail' AND ts - ts1 < INTERVAL 10 SECOND THEN 0 ELSE 1 END)
                OVER (PARTITION BY user_id ORDER BY ts, login_id) AS run FROM o)
SELECT user_id, arg_min(login_id, (ts, login_id)) AS first_login_id, min(ts) AT TIME ZONE 'UTC' AS start_ts,
       max(ts) AT TIME ZONE 'UTC' AS end_ts, count(*) AS failures, count(DISTINCT ip) AS addresses,
       arg_max(coalesce(t2 = 'success' AND ts2 - ts < INTERVAL 10 SECOND, false), (ts, login_id)) AS broken_in
FROM r WHERE failed GROUP BY user_id, run HAVING count(*) > 1
"""
