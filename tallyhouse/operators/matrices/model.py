"""The matrix data model: the choices, criteria and cells tables, and the dense grid derived from them."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tallyhouse.operators.scale.groups import Join, choose_join, plan_groups
from tallyhouse.operators.scale.skew import HotKeys, salted_join, tiled_join

MATRIX_KEYS = ["matrix_id"]
CHOICE_KEYS = ["matrix_id", "choice_id"]
CRITERION_KEYS = ["matrix_id", "criterion_id"]
CELL_KEYS = ["matrix_id", "choice_id", "criterion_id"]
ENTRY_KEYS = ["matrix_id", "axis", "entry_id"]
TABLE_KEYS = {
    "matrix_choices": CHOICE_KEYS,
    "matrix_criteria": CRITERION_KEYS,
    "matrix_cells": CELL_KEYS,
}

# The editor's grade range, and the default it displays for an unset cell.
MIN_GRADE = 1
MAX_GRADE = 10
DEFAULT_GRADE = 5


@dataclass(frozen=True)
class Matrices:
    """Ordered lists of choices and criteria per matrix, and a sparse cell table that may contain orphans."""

    choices: DataFrame
    criteria: DataFrame
    cells: DataFrame

    @classmethod
    def from_entries(cls, entries: DataFrame, cells: DataFrame) -> "Matrices":
        """Build matrices by splitting the entries into choices and criteria. Inverse of `entries()`."""

        def select_axis(axis: str) -> DataFrame:
            axis_entries = entries.filter(col("axis") == axis)
            return axis_entries.selectExpr(
                "matrix_id", f"entry_id AS {axis}_id", "name", "int(position)"
            )

        return cls(select_axis("choice"), select_axis("criterion"), cells)

    def tables(self) -> dict[str, DataFrame]:
        """Return the three DataFrames keyed by table name."""
        return dict(
            zip(TABLE_KEYS, (self.choices, self.criteria, self.cells), strict=True)
        )

    def named_in(self, matrix_ids: DataFrame) -> "Matrices":
        """Return only the matrices whose `matrix_id` appears in `matrix_ids`."""
        return Matrices(
            *(
                filter_by_matrix_ids(table, matrix_ids)
                for table in self.tables().values()
            )
        )

    def entries(self) -> DataFrame:
        """Union choices and criteria, with `axis` as the discriminator and each id as `entry_id`."""

        def to_entries(df: DataFrame, axis: str) -> DataFrame:
            return df.selectExpr(
                "matrix_id",
                f"'{axis}' AS axis",
                f"{axis}_id AS entry_id",
                "name",
                "position",
            )

        return to_entries(self.choices, "choice").union(
            to_entries(self.criteria, "criterion")
        )

    def live_cells(self, join: Join = DataFrame.join) -> DataFrame:
        """Return the cells whose choice and criterion both exist."""
        valid_cells = join(
            join(self.cells, self.criteria, CRITERION_KEYS, "left_semi"),
            self.choices,
            CHOICE_KEYS,
            "left_semi",
        )
        return valid_cells.select(*CELL_KEYS, "grade", "notes")

    def without_orphans(self, join: Join = DataFrame.join) -> "Matrices":
        return Matrices(self.choices, self.criteria, self.live_cells(join))

    def labelled_choices(self) -> DataFrame:
        return self.choices.selectExpr(
            *CHOICE_KEYS, "name AS choice_name", "position AS choice_position"
        )

    def labelled_criteria(self) -> DataFrame:
        return self.criteria.selectExpr(
            *CRITERION_KEYS, "name AS criterion_name", "position AS criterion_position"
        )

    def grid(self) -> DataFrame:
        """Return every choice-criterion pair per matrix, left-joined to its cell. `has_cell` flags a match."""

        def build_grid(
            hot: HotKeys, choices: DataFrame, criteria: DataFrame, cells: DataFrame
        ) -> DataFrame:
            pairs = tiled_join(choices, criteria, MATRIX_KEYS)
            return choose_join(hot)(
                pairs, cells.withColumn("has_cell", lit(True)), CELL_KEYS, "left"
            )

        grid_plan = plan_groups(
            MATRIX_KEYS, self.entries(), self.cells, generated=pair_count_sql()
        )
        grid = grid_plan.run(
            build_grid, self.labelled_choices(), self.labelled_criteria(), self.cells
        )
        return grid.fillna(False, ["has_cell"])


def pair_count_sql(condition: str = "true") -> str:
    """Return a SQL aggregate over a matrix's entries that counts choice-criterion pairs where both satisfy `condition`."""
    return f"count_if(axis = 'choice' AND {condition}) * count_if(axis = 'criterion' AND {condition})"


def filter_by_matrix_ids(table: DataFrame, matrix_ids: DataFrame) -> DataFrame:
    """Return the rows of `table` whose `matrix_id` appears in `matrix_ids`."""
    return salted_join(
        table, matrix_ids.select("matrix_id").distinct(), ["matrix_id"], "left_semi"
    )


def aggregate_entry_grades(matrices: Matrices) -> DataFrame:
    """Return each choice and criterion with its count of non-orphan `cells` and their `grade_sum`."""
    unpivot_sql = (
        "stack(2, 'choice', choice_id, 'criterion', criterion_id) AS (axis, entry_id)"
    )
    cells = matrices.live_cells().selectExpr("matrix_id", "grade", unpivot_sql)
    totals = cells.groupBy(*ENTRY_KEYS).agg(
        count("*").alias("cells"), F.sum("grade").alias("grade_sum")
    )
    return (
        matrices.entries()
        .join(totals, ENTRY_KEYS, "left")
        .fillna(0, ["cells", "grade_sum"])
    )
