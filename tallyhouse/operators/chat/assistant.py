"""Generate replies to messages with a language model."""

import logging
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, isnotnull, lit

from tallyhouse.runtime import materialize
from tallyhouse.sources.language_model import SETTINGS_PREFIX

# Reply used when the model returns no answer.
FALLBACK_REPLY = "⚠️ Sorry, I had trouble thinking right now."

Model = Callable[[str], str]


def answer_messages(messages: DataFrame, model: Model | None) -> DataFrame:
    """Add the model's `reply` to each message, using `FALLBACK_REPLY` when `answered` is false.

    The model is called once per distinct text. The Spark session settings `tasks` and `callsPerTask`
    limit concurrent calls. Answers are materialized before being joined back, so losing an executor
    later does not repeat calls. If `model` is None, `asked` is false for every message.
    """
    if model is None:
        return messages.withColumns(
            {"asked": lit(False), "answered": lit(False), "reply": lit(FALLBACK_REPLY)}
        )
    spark = messages.sparkSession
    num_tasks = int(
        spark.conf.get(
            SETTINGS_PREFIX + "tasks", str(spark.sparkContext.defaultParallelism)
        )
    )
    calls_per_task = int(spark.conf.get(SETTINGS_PREFIX + "callsPerTask", "8"))

    def call_model(prompt: str) -> str | None:
        try:
            return model(prompt)
        except Exception as error:
            logging.getLogger("tallyhouse").warning(
                "The model gave no answer: %s", error
            )
            return None

    def answer_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(calls_per_task) as pool:
            for batch in batches:
                yield batch.append_column(
                    "answer",
                    pa.array(
                        pool.map(call_model, batch["text"].to_pylist()), pa.string()
                    ),
                )

    prompts = messages.select("text").distinct().repartition(num_tasks, "text")
    answers = materialize(
        prompts.mapInArrow(answer_batches, "text string, answer string")
    )
    reply_columns = {
        "asked": lit(True),
        "answered": isnotnull("answer"),
        "reply": coalesce("answer", lit(FALLBACK_REPLY)),
    }
    return (
        messages.join(answers, "text")
        .withColumns(reply_columns)
        .select(*messages.columns, *reply_columns)
    )
