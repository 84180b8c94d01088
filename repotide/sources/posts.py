"""Payloads posted to the dashboard: one JSON object of column lists per panel.

A post counts when its payload parses as a JSON object. The current post of a
panel is its counting post with the latest batch end, then latest arrival,
then highest post id, so late retries of older batches never replace newer
snapshots. Choosing it is one grouped max over a struct, partially aggregated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Column lists each panel's payload must hold, by panel key.
PANEL_COLUMNS = {
    "data": {"language": T.StringType(), "count": T.LongType()},
    "datacha": {"language": T.StringType(), "count": T.LongType(), "C_time": T.StringType()},
    "datastar": {"language": T.StringType(), "star_average": T.DoubleType()},
    "data1": {"Pythonwords": T.StringType(), "count": T.LongType()},
    "data2": {"CSharpwords": T.StringType(), "count": T.LongType()},
    "data3": {"Javawords": T.StringType(), "count": T.LongType()},
}
# Options that keep Spark from reading texts in single quotes as JSON.
STRICT_JSON = {"allowSingleQuotes": "false"}


def is_json_object(payload: Column | str) -> Column:
    """True when the text is one JSON object and nothing else.

    The parser stops after the first value. Text behind it shows in how many
    elements the payload makes as part of a list.
    """
    c = F.col(payload) if isinstance(payload, str) else payload
    elements = lambda tail: F.json_array_length(F.concat(F.lit("["), c, F.lit(tail)))
    return (F.from_json(c, "map<string,string>", STRICT_JSON).isNotNull()
            & F.coalesce((elements("]") == 1) & (elements(",0]") == 2), F.lit(False)))


def counting_posts(posts: DataFrame) -> DataFrame:
    """Posts whose payload is present and a JSON object."""
    return posts.where(F.col("payload").isNotNull() & is_json_object("payload"))


def current_posts(posts: DataFrame) -> DataFrame:
    """The current post of each panel among `posts`."""
    best = F.max(F.struct("batch_end", "posted_at", "post_id", "batch_id", "payload")).alias("b")
    return posts.groupBy("panel").agg(best).select(
        "panel", "b.post_id", "b.batch_id", "b.batch_end", "b.payload")


def latest_snapshot(posts: DataFrame) -> DataFrame:
    """The current counting post of each panel."""
    return current_posts(counting_posts(posts))


def panel_staleness(posts: DataFrame) -> DataFrame:
    """Each panel's current batch and how many whole minutes it trails the newest batch."""
    from pyspark.sql import Window

    current = latest_snapshot(posts)
    newest = F.max("batch_end").over(Window.partitionBy())
    behind = F.floor((F.unix_micros(newest) - F.unix_micros("batch_end")) / F.lit(60_000_000)).cast("bigint")
    return current.select("panel", "batch_id", "batch_end", behind.alias("batches_behind"))


def parsed_payload(panel: str, payload: Column | str = "payload") -> Column:
    """The payload as a struct of typed lists for `panel`."""
    schema = T.StructType([T.StructField(name, T.ArrayType(t)) for name, t in PANEL_COLUMNS[panel].items()])
    c = F.col(payload) if isinstance(payload, str) else payload
    return F.from_json(c, schema, STRICT_JSON)


def usable(panel: str, parsed: str = "p") -> Column:
    """All of the panel's lists present and of equal length."""
    names = list(PANEL_COLUMNS[panel])
    first = F.size(F.col(f"{parsed}.{names[0]}"))
    cond = F.col(parsed).isNotNull()
    for name in names:
        cond = cond & F.col(f"{parsed}.{name}").isNotNull() & (F.size(F.col(f"{parsed}.{name}")) == first)
    return cond
