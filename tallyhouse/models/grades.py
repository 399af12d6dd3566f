"""Impute missing grades from how the same options are graded elsewhere."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, expr, lit

from tallyhouse.operators.matrices.model import (
    CELL_KEYS,
    CHOICE_KEYS,
    CRITERION_KEYS,
    DEFAULT_GRADE,
    MAX_GRADE,
    MIN_GRADE,
    Matrices,
)
from tallyhouse.runtime import materialize

# (keys, prior weight) per effect, in fitting order: option, matrix author, option-criterion interaction.
# The prior weight is the number of grades at which an effect is shrunk by half.
EFFECTS = (
    (["choice_name"], 3),
    (["matrix_id"], 5),
    (["choice_name", "criterion_name"], 2),
)

# Estimates are integer millionths of a grade, so sums do not depend on row order.
_FIXED_POINT_SCALE = 1_000_000


def predict_grades(matrices: Matrices) -> DataFrame:
    """Return a `predicted` grade for cells without a valid grade (role `fill`) and held-out cells (role `test`).

    Cells whose choice and criterion have the same position are held out, with their grade as `actual`.
    The prediction is the mean training grade plus `EFFECTS`, each a regularized mean of the residuals.
    """
    stored_cells = matrices.cells.join(
        matrices.labelled_criteria(), CRITERION_KEYS
    ).join(matrices.labelled_choices(), CHOICE_KEYS)
    train_df = materialize(_assign_splits(stored_cells).filter("role = 'train'"))
    mean = train_df.agg(avg("actual")).first()[0] or DEFAULT_GRADE
    effects = _fit_effects(
        train_df.withColumn(
            "rest",
            col("actual") * _FIXED_POINT_SCALE - round(mean * _FIXED_POINT_SCALE),
        )
    )

    # Build the dense grid only after fitting. The effects are materialized, so AQE can split skewed joins.
    target_cells = (
        _assign_splits(matrices.grid())
        .filter("role <> 'train'")
        .withColumn("shift", lit(0))
    )
    for keys, effect in effects:
        target_cells = (
            target_cells.join(effect, keys, "left")
            .withColumn("shift", expr("shift + nvl(effect, 0)"))
            .drop("effect")
        )
    prediction_expr = f"least(greatest(baseline + shift / {_FIXED_POINT_SCALE}, {MIN_GRADE}), {MAX_GRADE}) AS predicted"
    return target_cells.withColumn("baseline", lit(float(mean))).selectExpr(
        *CELL_KEYS, "role", "actual", prediction_expr, "baseline"
    )


def evaluate(predictions: DataFrame) -> DataFrame:
    """Compute RMSE on the held-out cells for the model and for a baseline that always predicts the mean."""
    return predictions.filter("role = 'test'").selectExpr(
        "count(*) AS test_rows",
        "sqrt(avg(pow(predicted - actual, 2))) AS rmse",
        "sqrt(avg(pow(baseline - actual, 2))) AS baseline_rmse",
    )


def _assign_splits(cells: DataFrame) -> DataFrame:
    has_valid_grade = f"grade BETWEEN {MIN_GRADE} AND {MAX_GRADE}"
    return cells.selectExpr(
        *CELL_KEYS,
        "choice_name",
        "criterion_name",
        f"if({has_valid_grade}, if(choice_position = criterion_position, 'test', 'train'), 'fill') AS role",
        f"if({has_valid_grade}, grade, NULL) AS actual",
    )


def _fit_effects(train_df: DataFrame) -> list[tuple[list[str], DataFrame]]:
    """Fit each effect to the residual (`rest`) of the previous ones and return (join keys, effect table) pairs."""
    effects = []
    for keys, prior_weight in EFFECTS:
        effect = materialize(
            train_df.groupBy(*keys).agg(
                expr(f"sum(rest) DIV (count(*) + {prior_weight}) AS effect")
            )
        )
        train_df = (
            train_df.join(effect, keys)
            .withColumn("rest", expr("rest - effect"))
            .drop("effect")
        )
        effects.append((keys, effect))
    return effects
