"""Chat transcripts from conversation turns, with a loss mask, and their reading back.

A transcript is a row of blocks, one for each run of turns of the same role::

    ### User: first text</turn>second text</turn>
    ### Assistant: answer</turn>

Control strings inside texts are escaped with backslashes, so neither ``##`` nor
``</turn>`` can stand in an escaped text, and every text can be
read back as it was. The mask lists where assistant texts stand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

END = "</turn>"
HEADER = r"(?s)^\n?### ([^\\:]*+(?:\\.[^\\:]*+)*+): "


def escape(text: Column) -> Column:
    """Double backslashes and break up ``##`` and ``</``."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    text = F.regexp_replace(text, "(?<=#)#", r"\\#")
    return F.replace(text, F.lit("</"), F.lit("<\\/"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conv_id: ``formatted`` string and ``loss_spans``, an array of
    (start, length) in characters of ``formatted``, counted from 1, one for each
    turn of role ``assistant``.

    Turns are sorted by turn, then role, then text; repeated rows stay. Null texts
    and roles count as empty, a null turn comes first, and null conv_ids make one
    conversation. Other columns are not read. A conversation becomes one string, so
    it has to fit in a row; partial sums and sorting stream through its turns.
    """
    said = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    before = F.lag("role").over(order)
    name = F.replace(escape(F.col("role")), F.lit(":"), F.lit("\\:"))
    header = F.when(before.isNull(), F.concat(F.lit("### "), name, F.lit(": "))).when(
        before != F.col("role"), F.concat(F.lit("\n### "), name, F.lit(": "))).otherwise("")
    said = said.select("conv_id", "turn", "role", "text", header.alias("header"), escape(F.col("text")).alias("body"))
    size = F.length("header") + F.length("body") + len(END)
    said = said.withColumn("start", F.sum(size.cast("long")).over(order.rowsBetween(Window.unboundedPreceding, 0))
                           - F.length("body") - len(END) + 1)
    # Adjacent turns of a role share a header; every piece is longer than zero, so starts sort them.
    pieces = F.sort_array(F.collect_list(F.struct(
        "start", F.concat("header", "body", F.lit(END)).alias("piece"), F.length("body").alias("length"),
        (F.col("role") == "assistant").alias("learn"))))
    return said.groupBy("conv_id").agg(pieces.alias("pieces")).select(
        "conv_id", F.array_join("pieces.piece", "").alias("formatted"),
        F.transform(F.filter("pieces", lambda p: p["learn"]),
                    lambda p: F.struct(p["start"], p["length"])).alias("loss_spans"))


def read_turns(formatted: DataFrame) -> DataFrame:
    """The turns in transcripts: conv_id, position from 0, role and text."""
    # Every turn ends with END, so the last piece of the split is what follows the last turn.
    pieces = formatted.select("conv_id", F.split("formatted", END).alias("pieces")).select(
        "conv_id", F.posexplode(F.slice("pieces", 1, F.size("pieces") - 1)).alias("position", "piece"))
    order = Window.partitionBy("conv_id").orderBy("position")
    role = F.when(F.col("piece").rlike(HEADER), F.regexp_extract("piece", HEADER, 1))
    return pieces.select("conv_id", "position", unescape(F.last(role, ignorenulls=True).over(order)).alias("role"),
                         unescape(F.regexp_replace("piece", HEADER, "")).alias("text"))


def transcript_digests(formatted: DataFrame) -> DataFrame:
    """Counts and SHA-256 digests of each transcript's turns and of the text under
    its loss mask, both read back from the transcript."""
    line = F.struct("position", F.concat_ws("\n", "role", "text", F.lit("")).alias("line"))
    turns = read_turns(formatted).groupBy("conv_id").agg(
        F.count("*").alias("n_turns"), F.array_join(F.sort_array(F.collect_list(line))["line"], "").alias("lines"))
    learnt = F.array_join(F.transform("loss_spans", lambda s: unescape(
        F.substring(F.col("formatted"), s["start"].cast("int"), s["length"]))), "")
    masks = formatted.select(F.col("conv_id").alias("id"), learnt.alias("learnt"),
                             F.length("formatted").cast("long").alias("formatted_chars"))
    return turns.join(masks, F.col("conv_id").eqNullSafe(F.col("id"))).select(
        "conv_id", "n_turns", F.sha2("lines", 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
        "formatted_chars")
