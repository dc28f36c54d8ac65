"""Rebuild conversations from messages that quote each other.

Replies in mail and forums carry what they answer as quoted lines, one ``>`` more per level.  Quoting a message puts each of its lines one
level deeper, own lines and quotes alike.  So a quoted passage is joined, by level and a hash of its normalised words, to the first message
of the thread that has the same words one level higher.  A message answers the one that most of its quoted words lead to.

Mail programs break and join lines.  Passages are therefore taken in three sizes: a line, a line with the next one, and a paragraph of one
level.  A passage counts as quoted if any of them has an original.

Quoted lines with an original go, and so do a line like "On Monday, a friend wrote:" above them and empty quoted lines between them.  A few
short lines that also occur elsewhere don't make a quote: more than half of the words of a run of quoted lines must have an original.  All
other lines stay as they are: indentation, code prompts that start with ``>``, and quotes of messages that are not in the table.

Defined results: a null or empty text quotes nothing.  A message without a known original starts a conversation of its own.  The more
messages have a passage, the less it weighs.  Different rows with one thread and message are parts of one message: what stays of them is
joined by empty lines, in the order of the texts, and the quotes of all parts count.  Equal parts count once.  Messages with a null thread
are searched together, as one thread.  A message with a null number comes after all others of its thread, and no other answers it.  If
thread or number is null, rows can't be told to be parts of one message, so each different text is a message of its own.  An empty table
gives an empty table.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnsenrich.llm.tables import stored

LINE = re.compile(r"[^\n]*\n|[^\n]+")
MARKS = re.compile(r"((?:>[ ]?)*)(.*)", re.S)
#: Announces a quote, as in "On Monday, a friend wrote:".
ANNOUNCED = re.compile(r".{0,200}\b(?:wrote|writes|schrieb|écrit|escribió)\s*:\s*")
PASSAGE = pa.struct([("level", pa.int32()), ("words", pa.string()), ("size", pa.int32()), ("first", pa.int32()), ("last", pa.int32())])


def parse_lines(text: str) -> list[tuple[int, str]]:
    """Level and normalised words of each line."""
    parts = (MARKS.fullmatch(line) for line in LINE.findall(text))
    return [(m[1].count(">"), " ".join(m[2].lower().split())) for m in parts]


def passages(text: str) -> list[dict]:
    """Each line, each quoted line with the next one, and each paragraph of several lines of one level."""
    lines = parse_lines(text)
    spans = [(k, k) for k, (_, words) in enumerate(lines) if words]
    spans += [(k, k + 1) for k, ((level, words), (below, more)) in enumerate(zip(lines, lines[1:])) if words and more and 0 < below <= level]
    start = 0
    for k in range(1, len(lines) + 1):
        if k == len(lines) or not lines[k][1] or lines[k][0] != lines[start][0]:
            if k - start > 1:
                spans.append((start, k - 1))
            start = k + (k < len(lines) and not lines[k][1])
    found = {}
    for first, last in spans:
        words = " ".join(w for _, w in lines[first:last + 1])
        found[first, last] = {"level": lines[first][0], "words": words, "size": words.count(" ") + 1, "first": first, "last": last}
    return list(found.values())


def unquote(text: str, links: list[tuple[int, int]]) -> tuple[str, list[bool]]:
    """``text`` without its quotes, and which of the links from a line to a last one count.

    Links count in a run of quoted lines of which they cover more than half of the words; others are chance hits on short lines.
    """
    raw, lines = LINE.findall(text), parse_lines(text)
    hit, gone = [False] * len(lines), [False] * len(lines)
    for first, last in links:
        hit[first:last + 1] = [True] * (last + 1 - first)
    start = 0
    while start < len(lines):
        end = start + 1
        if lines[start][0]:
            while end < len(lines) and lines[end][0]:
                end += 1
            sizes = [len(words.split()) for _, words in lines[start:end]]
            if 2 * sum(n for n, h in zip(sizes, hit[start:end]) if h) > sum(sizes):
                gone[start:end] = hit[start:end]
        start = end
    counted = [gone[first] for first, _ in links]
    if not any(gone):
        return text, counted
    for run in (range(len(lines)), range(len(lines) - 1, -1, -1)):
        before = False
        for k in run:
            gone[k] = before = gone[k] or before and lines[k][0] > 0 and not lines[k][1]
    for k in range(len(lines) - 1):
        if gone[k + 1] and not lines[k][0] and ANNOUNCED.fullmatch(raw[k]):
            gone[k] = True
    stay = [k for k in range(len(lines)) if not gone[k]]
    full = [k for k in stay if lines[k][0] or lines[k][1]]
    return "".join(raw[k] for k in stay if full and full[0] <= k <= full[-1]).removesuffix("\n").removesuffix("\r"), counted


def _passages(texts: pa.Array) -> pa.Array:
    return pa.array([passages(text or "") for text in texts.to_pylist()], pa.list_(PASSAGE))


def _unquoted(texts: pa.Array, links: pa.Array) -> pa.Array:
    """The own text, and a flag for each link."""
    spans = ([(x["first"], x["last"]) for x in own or ()] for own in links.to_pylist())
    own, counted = zip(*(unquote(text or "", found) for text, found in zip(texts.to_pylist(), spans))) if len(texts) else ((), ())
    return pa.StructArray.from_arrays([pa.array(own, pa.string()), pa.array(counted, pa.list_(pa.bool_()))], ["own", "counted"])


def link_quotes(messages: DataFrame) -> DataFrame:
    """``messages`` has ``thread, message, text``; within a thread, messages are numbered in the order they were sent.

    Returns ``thread, message, answers, first_message, depth, place, text``: the message answered (null if none), the conversation's
    first message, the number of answers in between, the place in the conversation from 0, and the text without quotes.
    """
    # Structs equal each other when their fields are null, so messages with null keys take part in the joins.
    alone = F.when(F.expr("thread is null or message is null"), F.xxhash64("text"))
    number = F.struct(F.col("message").isNull().alias("last"), F.col("message").alias("number"), alone.alias("alone"))
    rows = messages.select(F.struct(F.col("thread").alias("id")).alias("thread"), number.alias("message"), F.coalesce("text", F.lit("")).alias("text"))
    parts = stored(rows.withColumn("part", F.xxhash64("text")).dropDuplicates(["thread", "message", "part"]), "messages")
    made = F.arrow_udf(_passages, "array<struct<level int, words string, size int, first int, last int>>")("text")
    found = parts.select("thread", "message", "part", F.inline(made))
    found = stored(found.withColumn("passage", F.xxhash64("words")).drop("words"), "passages")

    written = found.select("thread", "message", "passage", (F.col("level") + 1).alias("level")).distinct()
    firsts = stored(written.groupBy("thread", "passage", "level").agg(F.min("message").alias("answers"), F.count("*").alias("writers")), "originals")
    quotes = found.where("level > 0").join(firsts, ["thread", "passage", "level"]).where("answers.number < message.number or message.last and not answers.last")
    links = quotes.groupBy("thread", "message", "part").agg(F.collect_list(F.struct("first", "last", "answers", (F.col("size") / F.col("writers")).alias("weight"))).alias("links"))
    judged = parts.join(links, ["thread", "message", "part"], "left").withColumn("judged", F.arrow_udf(_unquoted, "struct<own string, counted array<boolean>>")("text", "links"))
    judged = stored(judged.select("thread", "message", "text", "judged.own", F.filter("links", lambda link, k: F.get("judged.counted", k)).alias("links")), "own-texts")

    votes = judged.select("thread", "message", F.inline("links")).groupBy("thread", "message", "answers").agg(F.sum("weight").alias("votes"))
    best = votes.groupBy("thread", "message").agg(F.min(F.struct((-F.col("votes")).alias("votes"), "answers"))["answers"].alias("answers"))
    linked = stored(judged.select("thread", "message").distinct().join(best, ["thread", "message"], "left"), "answers")
    texts = judged.groupBy("thread", "message").agg(F.sort_array(F.collect_list(F.struct("text", "own")))["own"].alias("own"))
    texts = texts.select("thread", "message", F.array_join(F.filter("own", lambda text: text != ""), "\n\n").alias("own"))

    start = F.coalesce("answers", "message")
    up = stored(linked.select("thread", "message", start.alias("top"), F.col("answers").isNotNull().cast("int").alias("depth")), "tops")
    while True:
        above = up.select("thread", F.col("message").alias("top"), F.col("top").alias("higher"), F.col("depth").alias("more"))
        step = up.join(above, ["thread", "top"]).select("thread", "message", F.col("higher").alias("top"), (F.col("depth") + F.col("more")).alias("depth"), (F.col("higher") != F.col("top")).alias("moved"))
        step = stored(step, "tops")
        up = step.drop("moved")
        if step.where("moved").isEmpty():
            break
    levels = up.groupBy("thread", "top", "depth").count()
    before = levels.withColumn("before", F.expr("sum(count) over (partition by thread, top order by depth) - count")).drop("count")
    within = F.expr("row_number() over (partition by thread, top, depth order by message)") - 1
    placed = up.withColumn("within", within).join(before, ["thread", "top", "depth"])
    out = placed.join(linked, ["thread", "message"]).join(texts, ["thread", "message"])
    return out.select(F.col("thread.id").alias("thread"), F.col("message.number").alias("message"), F.col("answers.number").alias("answers"), F.col("top.number").alias("first_message"), "depth", (F.col("within") + F.col("before")).cast("long").alias("place"), F.col("own").alias("text"))
