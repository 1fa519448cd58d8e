"""Conversations rebuilt from the passages that replies quote.

Quoted lines are parsed by nesting level.  A level's whole text, its unbroken
runs, and their paragraphs and lines are normalised and hashed, and looked up
among the same passages of what messages themselves say.  The best match of the
least nested level that has one names the message replied to; following these
links gives each message's conversation and depth.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.staging import staged

_MARKS = re.compile(r"\s*((?:>\s?)+)")
# The line that mail programs put before a quotation.
_INTRODUCTION = re.compile(r"(?i)^\s*on .{0,200} wrote:\s*$")
_BLANK_LINES = re.compile(r"\n\s*\n")

_PASSAGE = "whole: boolean, passage: binary, size: int"
_PASSAGE_FIELDS = [("whole", pa.bool_()), ("passage", pa.binary()), ("size", pa.int32())]


def split_levels(text: str) -> dict[int, list[str]]:
    """The unbroken runs of lines at each quote level; level 0 is the message's own."""
    levels: dict[int, list[list[str]]] = {0: []}
    last = None
    for line in text.split("\n"):
        marks = _MARKS.match(line)
        level = marks.group(1).count(">") if marks else 0
        if level or not _INTRODUCTION.match(line):
            runs = levels.setdefault(level, [])
            if level != last:
                runs.append([])
            runs[-1].append(line[marks.end():] if marks else line)
            last = level
    return {level: ["\n".join(run) for run in runs] for level, runs in levels.items()}


def passages(runs: list[str]) -> list[dict]:
    """Hashes of the whole text and of its runs, paragraphs and lines, without regard to case and white space."""
    parts = {part for run in runs for part in (run, *_BLANK_LINES.split(run), *run.split("\n"))}
    plain = {(whole, " ".join(part.casefold().split())) for whole, some in ((True, ["\n".join(runs)]), (False, parts)) for part in some}
    return [{"whole": whole, "passage": hashlib.blake2b(part.encode(), digest_size=16).digest(), "size": len(part)}
            for whole, part in sorted(plain) if part]


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    own_type, quoted_type = pa.list_(pa.struct(_PASSAGE_FIELDS)), pa.list_(pa.struct([("level", pa.int32()), *_PASSAGE_FIELDS]))
    for batch in batches:
        split = [split_levels(t or "") for t in batch.column("text").to_pylist()]
        quoted = [[{"level": n, **found} for n, runs in sorted(s.items()) if n for found in passages(runs)] for s in split]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("message_id", "mailbox", "sent")), pa.array(["\n".join(s[0]).strip() for s in split], pa.string()),
             pa.array([passages(s[0]) for s in split], own_type), pa.array(quoted, quoted_type)],
            ["message_id", "mailbox", "sent", "text", "own", "quoted"])


def link_quotations(messages: DataFrame) -> DataFrame:
    """Conversations of ``messages`` (``message_id``, ``mailbox``, ``sent``, ``text``; longs but for the text).

    Returns each message with ``parent_id`` (null if it quotes nothing that is
    found), ``conversation_id`` (the message that it all began with), ``depth``
    and its ``text`` without quotes; ordered by ``depth`` and ``sent``, replies
    follow what they answer.  Only earlier messages of the same mailbox are
    looked up, and of equal ones the first.  A quotation of a whole message goes
    before one of a part; among parts, long ones that few messages say count
    most.  A null text says and quotes nothing; ids are unique.
    """
    named = messages.select(*(F.col(c).cast("long").alias(c) for c in ("message_id", "mailbox", "sent")), F.col("text").alias("text"))
    parsed = staged(named.mapInArrow(_parse, f"message_id long, mailbox long, sent long, text string, own array<struct<{_PASSAGE}>>, "
                                             f"quoted array<struct<level: int, {_PASSAGE}>>"), "messages")
    said = staged(parsed.select("message_id", "mailbox", "sent", F.inline("own")).groupBy("mailbox", "whole", "passage")
                  .agg(F.min(F.struct(F.col("sent").alias("first_sent"), F.col("message_id").alias("original"))).alias("first"),
                       F.count(F.lit(1)).alias("sayings"))
                  .select("mailbox", "whole", "passage", "first.*", "sayings"), "passages")
    quotes = parsed.select("message_id", "mailbox", "sent", F.inline("quoted"))
    rank = F.struct("level", ~F.col("whole"), -F.col("size") / F.col("sayings"), -F.col("first_sent"), "original")
    links = staged(quotes.join(said, ["mailbox", "whole", "passage"]).where("first_sent < sent")
                   .groupBy("message_id").agg(F.min_by("original", rank).alias("parent_id")), "replies")

    # Pointer doubling: every round looks twice as far up, for the messages that aren't at the top yet.
    climbing = links.select("message_id", F.col("parent_id").alias("top"), F.lit(1).alias("depth"))
    arrived = climbing.limit(0)
    while not climbing.isEmpty():
        known = climbing.unionByName(arrived)
        above = known.select(F.col("message_id").alias("top"), F.col("top").alias("higher"), F.col("depth").alias("more"))
        step = staged(climbing.join(above, "top", "left").select(
            "message_id", F.coalesce("higher", "top").alias("top"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.col("higher").isNotNull().alias("moved")), "threads")
        climbing = step.where("moved").drop("moved")
        arrived = arrived.unionByName(step.where("not moved").drop("moved"))
    return parsed.join(links, "message_id", "left").join(arrived, "message_id", "left").select(
        F.coalesce("top", "message_id").alias("conversation_id"), F.coalesce("depth", F.lit(0)).alias("depth"), "sent",
        "message_id", "parent_id", "text")
