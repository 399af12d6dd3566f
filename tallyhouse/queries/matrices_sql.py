"""DuckDB SQL equivalents of the queries in `queries.matrices`."""


def _grid_sql(cells_table: str) -> str:
    return f"""(
        SELECT matrix_id, choice_id, criterion_id, c.name AS choice_name, k.name AS criterion_name,
               c.position AS choice_position, k.position AS criterion_position,
               stored IS NOT NULL AS has_cell, grade, coalesce(grade, 0) AS scored_grade, notes
        FROM matrix_choices c JOIN matrix_criteria k USING (matrix_id)
        LEFT JOIN (SELECT *, true AS stored FROM {cells_table}) USING (matrix_id, choice_id, criterion_id))"""


def rank_choices_sql(cells_table: str) -> str:
    """Build a subquery that ranks the stored choices by their total grade in `cells_table`."""
    return f"""(
        SELECT *, floor(total / nullif(criteria, 0) * 100 + 0.5) / 100 AS average,
               CASE rank WHEN 1 THEN 'gold' WHEN 2 THEN 'silver' WHEN 3 THEN 'bronze' END AS medal
        FROM (
            SELECT matrix_id, choice_id, name, position, count(criterion_id) AS criteria,
                   coalesce(sum(scored_grade), 0)::BIGINT AS total,
                   (row_number() OVER (PARTITION BY matrix_id ORDER BY total DESC, position, choice_id))::INT AS rank
            FROM matrix_choices LEFT JOIN {_grid_sql(cells_table)} USING (matrix_id, choice_id)
            GROUP BY matrix_id, choice_id, name, position))"""


def _ordered_list_sql(expr: str, axis: str) -> str:
    return f"coalesce(list({expr} ORDER BY {axis}_position, {axis}_id) FILTER ({expr} IS NOT NULL), [])"


_GRID = _grid_sql("matrix_cells")
_RANKED = rank_choices_sql("matrix_cells")

DENSE_GRID = f"""
SELECT matrix_id, choice_id, criterion_id, choice_name, criterion_name, has_cell, if(has_cell, grade, 5) AS shown_grade,
       scored_grade, coalesce(notes, '') AS notes
FROM {_GRID}
"""

RANK_CHOICES = (
    f"SELECT matrix_id, choice_id, name, total, average, rank, medal FROM {_RANKED}"
)

SCORE_CHOICES = f"""
WITH by_name AS (
    SELECT matrix_id, choice_id, criterion_name, last(scored_grade ORDER BY criterion_position, criterion_id) AS grade
    FROM {_GRID} GROUP BY ALL
), listed AS (
    SELECT matrix_id, choice_id, list({{'name': criterion_name, 'grade': grade}} ORDER BY criterion_name) AS scores
    FROM by_name GROUP BY ALL
)
SELECT matrix_id, choice_id, name, total, average, coalesce(scores, []) AS scores, rank, medal
FROM {_RANKED} LEFT JOIN listed USING (matrix_id, choice_id)
"""

PIVOT_BY_CHOICE = f"""
SELECT matrix_id, choice_id, name, rank, {_ordered_list_sql("criterion_id", "criterion")} AS criterion_ids,
       {_ordered_list_sql("criterion_name", "criterion")} AS criterion_names, {_ordered_list_sql("scored_grade", "criterion")} AS grades,
       total, average
FROM {_RANKED} LEFT JOIN {_GRID} USING (matrix_id, choice_id) GROUP BY ALL
"""

PIVOT_BY_CRITERION = f"""
SELECT matrix_id, criterion_id, name, position, {_ordered_list_sql("choice_id", "choice")} AS choice_ids,
       {_ordered_list_sql("choice_name", "choice")} AS choice_names, {_ordered_list_sql("scored_grade", "choice")} AS grades
FROM matrix_criteria LEFT JOIN {_GRID} USING (matrix_id, criterion_id) GROUP BY ALL
"""

COLLECT_NOTES = f"""
SELECT matrix_id, 'choice' AS axis, choice_id AS entry_id, name,
       {_ordered_list_sql("criterion_name || ': ' || nullif(notes, '')", "criterion")} AS notes
FROM matrix_choices LEFT JOIN {_GRID} USING (matrix_id, choice_id) GROUP BY ALL
UNION ALL
SELECT matrix_id, 'criterion', criterion_id, name, {_ordered_list_sql("choice_name || ': ' || nullif(notes, '')", "choice")}
FROM matrix_criteria LEFT JOIN {_GRID} USING (matrix_id, criterion_id) GROUP BY ALL
"""

MATRIX_INTEGRITY_AUDIT = f"""
WITH grid AS MATERIALIZED {_GRID}, counts AS (
    SELECT matrix_id,
           (SELECT count(*) FROM matrix_choices WHERE matrix_id = m.matrix_id) AS choices,
           (SELECT count(*) FROM matrix_criteria WHERE matrix_id = m.matrix_id) AS criteria,
           (SELECT count(*) FROM matrix_cells ANTI JOIN grid USING (matrix_id, choice_id, criterion_id)
            WHERE matrix_id = m.matrix_id) AS orphan_cells,
           (SELECT count(*) FROM grid WHERE matrix_id = m.matrix_id AND NOT has_cell) AS missing_cells,
           (SELECT count(*) FROM grid WHERE matrix_id = m.matrix_id AND has_cell AND grade IS NULL) AS cleared_grades,
           (SELECT count(*) FROM grid WHERE matrix_id = m.matrix_id AND grade NOT BETWEEN 1 AND 10) AS out_of_range,
           (SELECT count(*) - count(DISTINCT name) FROM matrix_criteria WHERE matrix_id = m.matrix_id) AS repeated_names
    FROM (SELECT matrix_id FROM matrix_choices UNION SELECT matrix_id FROM matrix_criteria
          UNION SELECT matrix_id FROM matrix_cells) m
)
SELECT *, choices * criteria > 0
       AND orphan_cells + missing_cells + cleared_grades + out_of_range + repeated_names = 0 AS clean
FROM counts
"""

DOMINATED_CHOICES = f"""
WITH duels AS (
    SELECT matrix_id, loser.choice_id AS loser_id, winner.choice_id
    FROM {_GRID} loser JOIN {_GRID} winner USING (matrix_id, criterion_id) GROUP BY matrix_id, loser_id,
    winner.choice_id
    HAVING bool_and(winner.scored_grade >= loser.scored_grade) AND bool_or(winner.scored_grade > loser.scored_grade)
), ranked_duels AS (SELECT * FROM duels JOIN {_RANKED} USING (matrix_id, choice_id))
SELECT c.matrix_id, c.choice_id, count(rank) AS dominators, count(rank) = 0 AS on_front,
       arg_min(d.choice_id, rank) AS best_dominator
FROM matrix_choices c LEFT JOIN ranked_duels d ON d.matrix_id = c.matrix_id AND loser_id = c.choice_id GROUP BY ALL
"""

WINNER_SENSITIVITY = f"""
WITH without AS (
    SELECT matrix_id, criterion_id, arg_min(choice_id, rank) AS winner,
           first(choice_id ORDER BY total - scored_grade DESC, position, choice_id) AS winner_without,
           list(total - scored_grade ORDER BY total - scored_grade DESC) AS totals
    FROM {_GRID} JOIN {_RANKED} USING (matrix_id, choice_id) GROUP BY ALL
)
SELECT * EXCLUDE (totals), totals[1] AS total_without, totals[1] - totals[2] AS margin_without,
       winner <> winner_without AS decisive
FROM without
"""

CHOICE_LEADERBOARD = f"""
SELECT name, count(*) AS entries, count(DISTINCT matrix_id) AS matrices, count(*) FILTER (rank = 1) AS gold,
       count(*) FILTER (rank = 2) AS silver, count(*) FILTER (rank = 3) AS bronze, gold / entries AS win_rate,
       sum(total) / sum(criteria) AS mean_grade
FROM (SELECT * FROM {_RANKED} WHERE criteria > 0 QUALIFY count(*) OVER (PARTITION BY matrix_id) > 1) GROUP BY name
"""

CHOICE_STRENGTHS = f"""
WITH RECURSIVE played AS MATERIALIZED (
    SELECT a.name, b.name AS opponent, (sign(a.total - b.total) + 1) / 2 AS won
    FROM {_RANKED} a JOIN {_RANKED} b USING (matrix_id) WHERE a.criteria > 0 AND a.name <> b.name
), ratings(iteration, name, games, wins, strength) AS (
    SELECT 0, name, count(*), sum(won), 1::DOUBLE FROM played GROUP BY name
    UNION ALL
    SELECT own.iteration + 1, own.name, own.games, own.wins,
           (own.wins + 1) / (2 / (own.strength + 1) + sum(1 / (own.strength + other.strength)))
    FROM played JOIN ratings own USING (name) JOIN ratings other ON other.name = opponent
    WHERE own.iteration < 20 GROUP BY own.iteration, own.name, own.games, own.wins, own.strength
)
SELECT name, games, wins, strength FROM ratings WHERE iteration = 20
"""

_STORED_ENTRIES = """(
    SELECT matrix_id, 'choice' AS axis, choice_id AS entry_id, name, position FROM matrix_choices
    UNION ALL SELECT matrix_id, 'criterion', criterion_id, name, position FROM matrix_criteria)"""


def _entries_after_edits_sql(*ops: str) -> str:
    """Build SQL that applies either add or delete edits and returns choices and criteria with cell counts and grade sums."""
    return f"""
        WITH named AS (
            SELECT matrix_id, split_part(op, '_', 2) AS axis, if(axis = 'choice', choice_id, criterion_id) AS entry_id,
                   op, ts, seq
            FROM matrix_edits WHERE op IN {list(ops)} AND entry_id IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY matrix_id, op, entry_id ORDER BY ts, seq) = 1
        ), kept AS (
            SELECT *, false AS added FROM {_STORED_ENTRIES}
            ANTI JOIN (FROM named WHERE op LIKE 'delete%') USING (matrix_id, axis, entry_id)
            UNION ALL BY NAME
            SELECT *, true AS added FROM named ANTI JOIN {_STORED_ENTRIES} USING (matrix_id, axis, entry_id)
            WHERE op LIKE 'add%'
        ), entries AS MATERIALIZED (
            SELECT *, row_number() OVER (PARTITION BY matrix_id, axis ORDER BY added, ts, seq, position,
                   entry_id) AS place FROM kept
        ), pairs AS (
            SELECT c.matrix_id, unnest(['choice', 'criterion']) AS axis, unnest([c.entry_id, k.entry_id]) AS entry_id,
                   if(c.added OR k.added, 5, coalesce(grade, 0)) AS grade
            FROM entries c JOIN entries k ON c.matrix_id = k.matrix_id AND c.axis = 'choice' AND k.axis = 'criterion'
            LEFT JOIN matrix_cells x ON x.matrix_id = c.matrix_id AND choice_id = c.entry_id
                 AND criterion_id = k.entry_id
            WHERE c.added OR k.added OR choice_id IS NOT NULL
        )
        SELECT matrix_id, axis, entry_id, coalesce(name, if(axis = 'choice', 'Choice ', 'Criteria ') || place) AS name,
               (place - 1)::INT AS position, added, count(grade) AS cells, coalesce(sum(grade), 0)::BIGINT AS grade_sum
        FROM entries LEFT JOIN pairs USING (matrix_id, axis, entry_id) GROUP BY ALL"""


EXTEND_MATRICES = f"SELECT * EXCLUDE (cells) FROM ({_entries_after_edits_sql('add_choice', 'add_criterion')})"

PRUNE_MATRICES = f"SELECT * EXCLUDE (added) FROM ({_entries_after_edits_sql('delete_choice', 'delete_criterion')})"

ADD_CHOICES = (
    f"SELECT * EXCLUDE (added) FROM ({_entries_after_edits_sql('add_choice')})"
)

ADD_CRITERIA = (
    f"SELECT * EXCLUDE (added) FROM ({_entries_after_edits_sql('add_criterion')})"
)

DELETE_CHOICES = (
    f"SELECT * EXCLUDE (added) FROM ({_entries_after_edits_sql('delete_choice')})"
)

DELETE_CRITERIA = (
    f"SELECT * EXCLUDE (added) FROM ({_entries_after_edits_sql('delete_criterion')})"
)

UPSERT_CELLS = """
WITH latest AS (
    SELECT * FROM matrix_edits WHERE choice_id IS NOT NULL AND criterion_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY matrix_id, choice_id, criterion_id, op ORDER BY ts DESC, seq DESC) = 1
)
SELECT matrix_id, choice_id, criterion_id, if(g.op IS NULL, x.grade, g.grade) AS grade,
       if(n.op IS NULL, x.notes, n.notes) AS notes
FROM matrix_cells x
FULL JOIN (FROM latest WHERE op = 'set_grade') g USING (matrix_id, choice_id, criterion_id)
FULL JOIN (FROM latest WHERE op = 'set_notes') n USING (matrix_id, choice_id, criterion_id)
"""
