"""Strict parsers for the raw logs.

Each parser adds typed columns and a boolean ``valid`` to a DataFrame of
lines, in one projection, so a single scan feeds both the typed table and the
quarantine of rejected lines (``valid = false``). Nothing raises on bad
input: every check uses ``try_`` casts and anchored patterns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A base-10 integer: optional sign, ASCII digits, nothing else.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Access-log time and zone offset fields.
LOG_TIME_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
LOG_TIME_FORMAT = "dd/MM/yyyy:HH:mm:ss"
ZONE_PATTERN = r"^[+-][0-9]{4}\z"
# Largest epoch-second magnitude taken as a time: its microseconds fit a timestamp,
# and so do the bounds of windows of up to nine days around it.
MAX_EPOCH_SECONDS = 9_223_371_200_000


def _integer(text: Column, sql_type: str) -> Column:
    """The text as an integer of ``sql_type`` if it is a well-formed base-10
    integer that fits, else null."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(sql_type))


def _epoch_seconds_ts(seconds: Column) -> Column:
    return F.when(seconds.between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS), F.timestamp_seconds(seconds))


def _split_stage(lines: DataFrame, line_col: str, sep: str) -> DataFrame:
    """The line's fields as an array column ``_f``, computed once per row."""
    return lines.select("*", F.split(F.col(line_col), sep, -1).alias("_f"))


def _flagged(staged: DataFrame, fields: dict, valid: Column) -> DataFrame:
    return staged.select(*[c for c in staged.columns if c != "_f"],
                         *[e.alias(n) for n, e in fields.items()],
                         F.coalesce(valid, F.lit(False)).alias("valid"))


def _kept(staged: DataFrame, keep: list[str], fields: dict, valid: Column) -> DataFrame:
    return _flagged(staged, fields, valid).where("valid").select(*keep, *fields)


def _rejected(staged: DataFrame, keep: list[str], valid: Column) -> DataFrame:
    return staged.where(~F.coalesce(valid, F.lit(False))).select(*keep)


def _behavior_fields(f: Column):
    user_id = _integer(F.get(f, 0), "bigint")
    item_id = _integer(F.get(f, 1), "bigint")
    category_id = _integer(F.get(f, 2), "int")
    ts = _epoch_seconds_ts(_integer(F.get(f, 4), "bigint"))
    valid = ((F.size(f) >= 5) & user_id.isNotNull() & item_id.isNotNull()
             & category_id.isNotNull() & ts.isNotNull())
    return {"user_id": user_id, "item_id": item_id, "category_id": category_id,
            "behavior": F.get(f, 3), "ts": ts}, valid


def parse_user_behavior(lines: DataFrame, line_col: str = "line",
                        form: str = "flagged", keep: list[str] | None = None) -> DataFrame:
    """Parse headerless ``user_id,item_id,category_id,behavior,epoch_seconds``.

    Typed fields ``user_id``, ``item_id`` (bigint), ``category_id`` (int),
    ``behavior`` (field 4 exactly as written) and ``ts``. A line is valid when
    it has at least five fields and fields 1, 2, 5 are BIGINT and field 3 an
    INT; fields after the fifth are ignored.

    ``form``: ``flagged`` adds the fields and ``valid`` to every line;
    ``valid`` returns only valid lines (``keep`` columns plus the fields);
    ``rejected`` returns only the ``keep`` columns of invalid lines.
    """
    return _parse(lines, line_col, ",", _behavior_fields, form, keep)


def _access_fields(f: Column):
    time_text, zone = F.get(f, 3), F.get(f, 4)
    local = F.when(time_text.rlike(LOG_TIME_PATTERN),
                   F.try_to_timestamp(time_text, F.lit(LOG_TIME_FORMAT)))
    sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset_s = sign * (F.substring(zone, 2, 2).try_cast("int") * 3600
                       + F.substring(zone, 4, 2).try_cast("int") * 60)
    ts = F.when(zone.rlike(ZONE_PATTERN) & local.isNotNull(),
                F.timestamp_micros(F.unix_micros(local) - offset_s.cast("long") * 1_000_000))
    valid = (F.size(f) >= 7) & ts.isNotNull()
    return {"ip": F.get(f, 0), "user_id": F.get(f, 2), "ts": ts, "method": F.get(f, 5),
            "url": F.get(f, 6)}, valid


def parse_access_log(lines: DataFrame, line_col: str = "line",
                     form: str = "flagged", keep: list[str] | None = None) -> DataFrame:
    """Parse ``ip - user dd/MM/yyyy:HH:mm:ss zone METHOD url`` lines.

    Fields are split on single spaces (two spaces make an empty field); the
    time is local time at the zone offset, converted to UTC. Typed fields
    ``ip``, ``user_id``, ``ts``, ``method``, ``url``; ``form`` as in
    ``parse_user_behavior``.
    """
    return _parse(lines, line_col, " ", _access_fields, form, keep)


def _keyed_fields(f: Column):
    key = F.get(f, 0)
    ts = _epoch_seconds_ts(_integer(F.get(f, 1), "bigint"))
    valid = (F.size(f) >= 2) & (F.length(key) > 0) & ts.isNotNull()
    return {"key": key, "ts": ts}, valid


def parse_keyed_times(lines: DataFrame, line_col: str = "line",
                      form: str = "flagged", keep: list[str] | None = None) -> DataFrame:
    """Parse ``key epoch_seconds`` lines split on single spaces: ``key`` (field
    0 as written, non-empty) and ``ts`` (a BIGINT epoch in field 1; later
    fields are ignored). ``form`` as in ``parse_user_behavior``."""
    return _parse(lines, line_col, " ", _keyed_fields, form, keep)


def _parse(lines, line_col, sep, fields_of, form, keep):
    staged = _split_stage(lines, line_col, sep)
    fields, valid = fields_of(F.col("_f"))
    keep = keep if keep is not None else [c for c in lines.columns if c != line_col]
    if form == "flagged":
        return _flagged(staged, fields, valid)
    if form == "valid":
        return _kept(staged, keep, fields, valid)
    if form == "rejected":
        return _rejected(staged, keep, valid)
    raise ValueError("form must be 'flagged', 'valid' or 'rejected'")


def _dash_if_blank(c: Column) -> Column:
    return F.when(c.isNull() | (c == ""), F.lit("-")).otherwise(c)


def _null_if_dash(c: Column) -> Column:
    return F.when(c == "-", F.lit(None).cast("string")).otherwise(c)


def render_payment_lines(orders: DataFrame) -> DataFrame:
    """``order_id event_type tx_id epoch_seconds`` lines (blank tx_id as '-')."""
    return orders.select(F.concat_ws(
        " ", F.col("order_id"), F.col("event_type"), _dash_if_blank(F.col("tx_id")),
        F.unix_seconds(F.col("ts")).cast("string")).alias("line"))


def render_receipt_lines(receipts: DataFrame) -> DataFrame:
    """``tx_id pay_channel epoch_seconds`` lines (null channel as '-')."""
    return receipts.select(F.concat_ws(
        " ", F.col("tx_id"), _dash_if_blank(F.col("pay_channel")),
        F.unix_seconds(F.col("ts")).cast("string")).alias("line"))


def parse_transaction_lines(lines: DataFrame, kind: str, line_col: str = "line") -> DataFrame:
    """Parse payment (4 fields) or receipt (3 fields) lines into one schema:
    kind, order_id, event_type, tx_id, pay_channel, ts ('-' reads as null)."""
    f = F.split(F.col(line_col), " ", -1)
    null = F.lit(None).cast("string")
    if kind == "payment":
        return lines.select(
            F.lit("payment").alias("kind"), F.get(f, 0).alias("order_id"),
            F.get(f, 1).alias("event_type"), _null_if_dash(F.get(f, 2)).alias("tx_id"),
            null.alias("pay_channel"),
            _epoch_seconds_ts(_integer(F.get(f, 3), "bigint")).alias("ts"))
    if kind == "receipt":
        return lines.select(
            F.lit("receipt").alias("kind"), null.alias("order_id"), null.alias("event_type"),
            _null_if_dash(F.get(f, 0)).alias("tx_id"),
            _null_if_dash(F.get(f, 1)).alias("pay_channel"),
            _epoch_seconds_ts(_integer(F.get(f, 2), "bigint")).alias("ts"))
    raise ValueError("kind must be 'payment' or 'receipt'")
