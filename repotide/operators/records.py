"""From raw repository sightings to cleaned, epoch-deduplicated records.

The poller sends a repository at most once per epoch of four polls: the first
sighting wins, ordered by poll, then newest push, then merge position. Here
that rule is one grouped `min` over a struct whose field order is the
preference order, so Spark pre-aggregates on the map side and the shuffle
carries at most one candidate per key and map task, however often a single
repository recurs. Exact repeated deliveries (same `seq`) fall into the same
group and collapse with it, so no separate shuffle on `seq` is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repotide.functions.text import wire_description

# Polls that share one dedup epoch: the poller forgets every name after four polls.
POLLS_PER_EPOCH = 4

RECORD_COLUMNS = ["seq", "poll_id", "observed_at", "full_name", "language",
                  "stars", "description", "pushed_at"]


def epoch_of(poll_id: Column | str, polls_per_epoch: int | None = POLLS_PER_EPOCH) -> Column:
    """Integer epoch of a poll; with no epoch length every poll shares epoch 0."""
    c = F.col(poll_id) if isinstance(poll_id, str) else poll_id
    if polls_per_epoch is None:
        return F.lit(0).cast("bigint")
    return F.floor(c / F.lit(polls_per_epoch)).cast("bigint")


def drop_null_language(sightings: DataFrame) -> DataFrame:
    """Keep sightings that carry a language; a sighting without one never marks its name as seen."""
    return sightings.where(F.col("language").isNotNull())


def distinct_deliveries(sightings: DataFrame, *cluster_by: str) -> DataFrame:
    """One row per `seq`: a poll delivered twice repeats its rows exactly.

    `cluster_by` names columns that copies share (such as `poll_id`); putting
    them in the key lets a following window on those columns reuse this shuffle.
    """
    return sightings.dropDuplicates([*cluster_by, "seq"])


def preference(*fields: Column) -> Column:
    """A struct whose natural ordering is the first-sighting preference."""
    return F.struct(*fields)


def first_sightings(sightings: DataFrame, polls_per_epoch: int | None = POLLS_PER_EPOCH) -> DataFrame:
    """Keep the first sighting of each (epoch, full_name): lowest poll, latest push, lowest seq.

    Input must already have null languages dropped. Names compare exactly and a
    null name is one name. Returns the original columns plus `epoch`.
    """
    rest = [c for c in sightings.columns if c not in ("poll_id", "seq")]
    best = F.min(preference(
        F.col("poll_id").alias("k_poll"),
        F.col("pushed_at").isNull().alias("k_push_null"),
        (-F.unix_micros("pushed_at")).alias("k_push"),
        F.col("seq").alias("k_seq"),
        *[F.col(c).alias(f"v_{c}") for c in rest],
    )).alias("best")
    grouped = (sightings
               .withColumn("epoch", epoch_of("poll_id", polls_per_epoch))
               .groupBy("epoch", F.col("full_name").alias("k_name"))
               .agg(best))
    out = [F.col("best.k_seq").alias("seq"), F.col("epoch"),
           F.col("best.k_poll").alias("poll_id")]
    out += [F.col(f"best.v_{c}").alias(c) for c in rest]
    return grouped.select(*out)


def epoch_dedup(sightings: DataFrame, polls_per_epoch: int | None = POLLS_PER_EPOCH) -> DataFrame:
    """Kept sightings per epoch, descriptions untouched."""
    return first_sightings(drop_null_language(sightings), polls_per_epoch)


# Columns the first-sighting rule itself reads.
DEDUP_COLUMNS = ["seq", "poll_id", "full_name", "language", "pushed_at"]


def sightings_to_records(sightings: DataFrame, polls_per_epoch: int | None = POLLS_PER_EPOCH,
                         columns: list[str] | None = None) -> DataFrame:
    """Raw sightings to records: drop null language, epoch dedup, clean descriptions.

    `columns` limits the record columns carried through the dedup shuffle (the
    rule's own columns are always read), so a job that needs only languages
    does not read or shuffle descriptions.
    """
    if columns is not None:
        keep = list(dict.fromkeys([*DEDUP_COLUMNS, *columns]))
        sightings = sightings.select(*[c for c in RECORD_COLUMNS if c in keep])
    if "description" in sightings.columns:
        # Clean on the map side: the shuffle then carries the shorter text.
        sightings = sightings.withColumn("description", wire_description("description"))
    kept = epoch_dedup(sightings, polls_per_epoch)
    return kept.select(*[c for c in RECORD_COLUMNS if c in kept.columns])


def order_by_push_time(sightings: DataFrame) -> DataFrame:
    """Number each poll's sightings from 1, newest push first, ties by seq.

    Groups are single polls (a few pages), so the window is bounded; the seq
    dedup is keyed by poll so both share one shuffle.
    """
    from pyspark.sql import Window

    w = Window.partitionBy("poll_id").orderBy(F.col("pushed_at").desc(), F.col("seq").asc())
    polls = sightings.select("seq", "poll_id", "pushed_at").repartition("poll_id")
    return (distinct_deliveries(polls, "poll_id")
            .select("seq", "poll_id", F.row_number().over(w).cast("bigint").alias("position")))


def project_record(sightings: DataFrame) -> DataFrame:
    """The three wire fields of each sighting, unchanged, keyed by seq."""
    return distinct_deliveries(sightings.select("seq", "language", "stars", "description"))
