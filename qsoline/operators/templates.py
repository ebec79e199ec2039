"""Message templates: what log messages have in common when their varying words are taken out.

Messages of one level, component and number of words are compared word by word from the
left.  Where many different words follow the same beginning, they become a placeholder.

Words that vary among some of the messages vary among all of them.  So lines are first
reduced to drafts: the templates of the few thousand messages read along with them.  Only
the distinct drafts are compared across tasks, and they give the same templates as
the messages would.  Large groups are split word by word with partial aggregations; once
a group is small enough for one task, that task finds the rest of its templates.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from qsoline.functions.logline import parse_log_line
from qsoline.session import shared_dir

# Python workers get these functions with the job and need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PLACEHOLDER = "<*>"
VARIES = " "  # stands for a varying word in drafts, where PLACEHOLDER may be a word of the message; no word has a space
MOST_WORDS = 10  # different words that may follow a beginning and stay as they are
SMALL_GROUP = 20_000  # distinct messages that one task handles


def _complete(templates: list[list[str]], words: list[list[str]], groups: list[list[int]], most_words: int) -> None:
    """Extend each template to the length of its message's ``words``.

    Each of ``groups`` has the positions of messages of one length whose templates agree so far.
    """
    while groups:
        group = groups.pop()
        place = len(templates[group[0]])
        if len(group) == 1 or place == len(words[group[0]]):
            for i in group:
                templates[i] += words[i][place:]
            continue
        following = defaultdict(list)
        for i in group:
            following[words[i][place]].append(i)
        if len(following) > most_words or VARIES in following:
            following = {VARIES: group}
        for word, members in following.items():
            for i in members:
                templates[i].append(word)
            groups.append(members)


def _draft(most_words: int):
    def draft(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            words = [message.split(" ") for message in rows["message"]]
            groups = defaultdict(list)
            for i, key in enumerate(zip(rows["level"], rows["component"], map(len, words), strict=True)):
                groups[key].append(i)
            drafts = [[] for _ in words]
            _complete(drafts, words, list(groups.values()), most_words)
            yield rows.assign(message=drafts)

    return draft


def _finish(most_words: int):
    def finish(rows: pd.DataFrame) -> pd.DataFrame:
        templates = [list(t) for t in rows["template"]]
        _complete(templates, [list(w) for w in rows["words"]], [list(range(len(rows)))], most_words)
        return pd.DataFrame({"level": rows["level"], "component": rows["component"], "message": rows["message"],
                             "template": [" ".join(PLACEHOLDER if w == VARIES else w for w in t) for t in templates]})

    return finish


def message_templates(messages: DataFrame, most_words: int = MOST_WORDS, small_group: int = SMALL_GROUP) -> DataFrame:
    """``level, component, message, template`` for distinct ``level, component, message``.

    A message is split at every single space, and empty words count.  It can also be a
    draft: an array of its words, with ``VARIES`` for those already known to vary.
    """
    shared_dir(messages.sparkSession)
    group = ["level", "component", "size", "template"]
    kind = messages.schema["message"].dataType
    words = F.col("message") if isinstance(kind, ArrayType) else F.split("message", " ", -1)
    open_ = messages.select("level", "component", "message", words.alias("words"), F.size(words).alias("size"),
                            F.array().cast("array<string>").alias("template")).checkpoint()
    small, place = None, 0
    while True:
        # one row for so many messages at least
        large = open_.groupBy(*group).count().where(F.col("count") > small_group).drop("count").checkpoint()
        done = open_.join(F.broadcast(large), group, "left_anti")
        small = done if small is None else small.unionByName(done)
        if large.isEmpty():
            break
        rest = open_.join(F.broadcast(large), group, "left_semi").withColumn("next", F.get("words", F.lit(place)))
        variety = (rest.groupBy(*group, "next").agg(F.lit(1).alias("one")).groupBy(*group)
                   .agg(((F.count(F.lit(1)) > most_words) | F.max(F.col("next") == VARIES)).alias("varies")))
        word = F.when(F.col("varies"), PLACEHOLDER).otherwise(F.col("next"))
        split = rest.join(F.broadcast(variety), group).withColumn("template", F.concat("template", F.array(word)))
        open_ = split.drop("next", "varies").checkpoint()
        place += 1
        small = small.unionByName(open_.where(F.col("size") == place))
        open_ = open_.where(F.col("size") > place)
    complete = F.size("template") == F.col("size")
    found = small.where(~complete).groupBy(*group).applyInPandas(
        _finish(most_words), f"level string, component string, message {kind.simpleString()}, template string")
    return found.unionByName(small.where(complete).select("level", "component", "message",
                                                          F.array_join("template", " ").alias("template")))


def log_templates(lines: DataFrame, most_words: int = MOST_WORDS, small_group: int = SMALL_GROUP) -> DataFrame:
    """Per level, component and template of structured lines: ``lines``, ``hosts`` and ``example_line_id``.

    Of re-shipped copies the one with the smallest ``line_id`` counts.
    """
    shared_dir(lines.sparkSession)
    parsed = parse_log_line(F.col("line"))
    first = (lines.select("host", "file_name", "line_no", "line_id", F.when(parsed["level"].isNotNull(), F.struct(
                 *[parsed[c].alias(c) for c in ("level", "component", "message")])).alias("parsed"))
             .groupBy("host", "file_name", "line_no")
             .agg(F.min("line_id").alias("line_id"), F.min_by("parsed", "line_id").alias("parsed"))
             .where(F.col("parsed").isNotNull()).select("host", "line_id", "parsed.*"))
    drafts = first.mapInPandas(_draft(most_words), "host string, line_id long, level string, component string, message array<string>")
    kinds = (drafts.groupBy("host", "level", "component", "message")
             .agg(F.count(F.lit(1)).alias("lines"), F.min("line_id").alias("line_id")).checkpoint())
    message = ["level", "component", "message"]
    templates = message_templates(kinds.select(*message).distinct(), most_words, small_group)
    return (kinds.join(templates, message).groupBy("level", "component", "template")
            .agg(F.sum("lines").alias("lines"), F.count_distinct("host").alias("hosts"),
                 F.min("line_id").alias("example_line_id")))
