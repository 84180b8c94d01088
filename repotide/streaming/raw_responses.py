"""Load the search API's raw answers from landed text files, as they arrive.

Each line of the files is an envelope, a JSON object with the number of the response and
the answer's text as it came. A broken answer never stops the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repotide.sources.posts import STRICT_JSON, is_json_object
from repotide.sources.tables import SCHEMAS
from repotide.streaming.common import for_each_nonempty, read_batches, run_available, write_batch

ANSWER_FIELDS = ["message", "total_count", "incomplete_results", "items"]
ANSWER_SCHEMA = ", ".join(f"{name} {SCHEMAS['search_responses'][name].dataType.simpleString()}" for name in ANSWER_FIELDS)
TYPED_SCHEMA = f"response_id bigint, outcome string, {ANSWER_SCHEMA}"


def parse_answers(answers: DataFrame) -> DataFrame:
    """Typed columns for answers (response_id, answer), with what came: a page, an error or something broken."""
    listed = F.from_json("answer", "items string", STRICT_JSON)["items"].startswith("[")
    outcome = (F.when(~F.coalesce(is_json_object("answer"), F.lit(False)), "broken")
               .when(F.coalesce(listed, F.lit(False)), "page").otherwise("error"))
    parsed = answers.withColumn("outcome", outcome).withColumn(
        "a", F.when(F.col("outcome") != "broken", F.from_json("answer", ANSWER_SCHEMA, STRICT_JSON)))
    return parsed.select("response_id", "answer", "outcome", *[F.col(f"a.{name}").alias(name) for name in ANSWER_FIELDS])


def load_raw_responses(spark: SparkSession, path: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Load what has landed below `path` since the last run on `root`, and return all answers so far.

    Broken answers keep their text below `broken/`; how many there were is counted below `broken-counts/`.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    envelope = reader.text(path).select(F.from_json("value", "response_id bigint, answer string").alias("e")).select("e.*")

    def store(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.drop("answer"), root, "answers", batch_id)
        broken = batch.where("outcome = 'broken'").select("response_id", "answer")
        write_batch(broken, root, "broken", batch_id)
        write_batch(broken.agg(F.count(F.lit(1)).alias("answers")), root, "broken-counts", batch_id)

    run_available(parse_answers(envelope).writeStream.foreachBatch(for_each_nonempty(store)), f"{root}/checkpoint")
    return read_batches(spark, root, "answers", TYPED_SCHEMA).select("response_id", "outcome", *ANSWER_FIELDS)
