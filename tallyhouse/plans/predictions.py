"""Jobs that fit a model and overwrite the `predictions` and `evaluation` tables."""

import logging
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models import categories, completion, grades
from tallyhouse.operators.finance.ledger import transactions
from tallyhouse.operators.finance.sessions import sessionize
from tallyhouse.plans.matrices import load_matrices
from tallyhouse.runtime import materialize
from tallyhouse.schemas import MESSAGES, REMINDERS
from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import read_table

logger = logging.getLogger(__name__)


def fill_grades(spark: SparkSession, matrices: str, output: str) -> Store:
    """Predict grades for empty cells, and report the holdout error against the baseline."""
    return _publish_predictions(
        grades.predict_grades(load_matrices(spark, matrices)), grades.evaluate, output
    )


def score_reminders(
    spark: SparkSession, reminders: str, output: str, cutoff: datetime
) -> Store:
    """Score the reminders created at or after `cutoff`, and report the area under the ROC curve."""
    scores_df = completion.predict_completion(
        read_table(spark, reminders, REMINDERS), cutoff
    )
    return _publish_predictions(scores_df, completion.evaluate, output)


def categorize_expenses(
    spark: SparkSession, messages: str, output: str, cutoff: datetime
) -> Store:
    """Predict categories for the expenses at or after `cutoff`, and report the accuracy against the baseline."""
    ledger_df = transactions(sessionize(read_table(spark, messages, MESSAGES)))
    return _publish_predictions(
        categories.suggest_categories(ledger_df, cutoff), categories.evaluate, output
    )


def _publish_predictions(
    predictions_df: DataFrame, evaluate: Callable[[DataFrame], DataFrame], output: str
) -> Store:
    predictions_df = materialize(predictions_df)
    store = Store(predictions_df.sparkSession, output)
    store.commit(
        {
            "predictions": predictions_df.drop("baseline"),
            "evaluation": evaluate(predictions_df),
        }
    )
    logger.info(
        "Evaluation of %s: %s", output, store.read("evaluation").first().asDict()
    )
    return store
