"""Replay the reminder bot's commands from a message log to compute table changes and reply data."""

from collections.abc import Callable
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    lit,
    lower,
    when,
    xxhash64,
)

from tallyhouse.functions.commands import is_integer, typed_id
from tallyhouse.functions.times import log_order_key
from tallyhouse.operators.chat.commands import extract_commands
from tallyhouse.operators.reminders.lookups import reminders_for_chats, status_to_view
from tallyhouse.operators.reminders.reports import with_completion_rate
from tallyhouse.operators.reminders.search import (
    prune_to_top_matches,
    find_matches,
    matches_pattern,
    with_patterns,
)
from tallyhouse.operators.reminders.table import (
    COLUMNS,
    is_after,
    get_max_id,
    build_new_reminders,
    newest_first,
)
from tallyhouse.operators.scale.ordered import (
    with_running_aggregates,
    running_count,
    running_max,
    running_sum,
)
from tallyhouse.operators.scale.skew import (
    HotKeys,
    broadcast_if_small,
    find_high_fanout_keys,
    find_hot_keys,
    salted_join,
)
from tallyhouse.operators.scale.spans import (
    point_in_time_join_pairwise,
    point_in_time_join_top_n,
    point_in_time_join,
)
from tallyhouse.runtime import materialize, spool
from tallyhouse.schemas import LOG_ORDER

# Reminder command names, the list arguments that select completed reminders, and the search result limit.
ADD = "reminderadd"
LIST = "reminderlist"
COMPLETE = "remindercomplete"
STATS = "reminderstats"
SEARCH = "remindersearch"
DELETE = "reminderdelete"
COMPLETED_WORDS = ("completed", "done")
SEARCH_RESULTS = 10

# Bucket size for a hot chat's adds and searches. A search first scans its own bucket and the previous one.
_STRETCH = 1024

_COMPLETED_BY_THEN = (
    "completed OR (finished IS NOT NULL AND finished < struct(ts, seq)) AS completed"
)
_ENTRY = ["n", "id", "text", _COMPLETED_BY_THEN, "created_at"]

# Takes requests and their chats' reminders, each valid between `since` and `until`, and returns the results.
_Plan = Callable[[DataFrame, DataFrame], DataFrame]


class CommandReplay:
    """Compute the result of applying `messages` to `reminders` in log order, across all chats.

    Adds get sequential ids after `last_id`, which defaults to the table's maximum id. A complete or
    delete only affects a reminder that exists at that time and belongs to the sender's chat.
    No sequential pass is needed: a reminder's state depends only on the commands that reference it.

    Commands and reminder lifecycles are read repeatedly, a few columns at a time, so they are persisted
    as Parquet. Streaming jobs disable `columnar`, because Spark only cleans up checkpoints.
    """

    def __init__(
        self,
        reminders: DataFrame,
        messages: DataFrame,
        last_id: int | None = None,
        columnar: bool = True,
    ):
        self._stored = reminders
        self._keep = partial(spool, purpose="replay") if columnar else materialize
        self._id_before = get_max_id(reminders) if last_id is None else last_id
        self._commands = self._keep(extract_commands(messages))

    @cached_property
    def last_id(self) -> int:
        """The highest id assigned, even if that reminder was later deleted."""
        return self._id_before + self._additions().count()

    def prepare_answers(self) -> None:
        """Populate the shared cached properties so that replies can be computed from multiple threads."""
        _ = self._lives, self._hot_chats, self._busy_chats, self._stored_counts

    def table(self) -> DataFrame:
        """Return the reminder table after all commands are applied."""
        return self._final_states().filter(~is_after("last_delete")).select(*COLUMNS)

    def changed_rows(self) -> DataFrame:
        """Return the added, completed or `removed` rows, for merging into a stored table."""
        changed = self._final_states().filter(
            "coalesce(born, last_complete, last_delete) IS NOT NULL"
        )
        return changed.select(*COLUMNS, is_after("last_delete").alias("removed"))

    def history(self) -> DataFrame:
        """Return every version of each reminder, with its validity interval and the action that closed it.

        Each command from the owning chat closes a version, up to the first delete. Without a delete, the last stays open.
        """
        versions = with_running_aggregates(
            self._owners_commands(self._all_rows).unionByName(
                self._all_rows, allowMissingColumns=True
            ),
            ["id"],
            [asc_nulls_last("at.ts"), "at.seq"],
            self._hot_ids,
            version=running_sum(lit(1)),
            previous=running_max("at").before(),
            earlier_deletes=running_count(col("deletes")).before(),
        )
        return versions.filter("earlier_deletes = 0").selectExpr(
            "id",
            "int(version)",
            "coalesce(previous, born).seq AS seq",
            "chat_id",
            "text",
            "completed OR previous IS NOT NULL AS completed",
            "coalesce(previous.ts, completed_at) AS completed_at",
            "coalesce(previous.ts, updated_at) AS valid_from",
            "at.ts AS valid_to",
            "CASE WHEN deletes THEN 'deleted' WHEN NOT deletes THEN 'completed' END AS ended_by",
        )

    def outcomes(self) -> DataFrame:
        """Return the status of each add, complete and delete, and the chat's reminder count after it.

        Successful commands also include the reminder's `text`.
        """
        columns = ["seq", "ts", "chat_id", "command", "status", "reminder_id"]
        add_outcomes = self._lives.filter("born IS NOT NULL").selectExpr(
            "born.*",
            "chat_id",
            f"'{ADD}' AS command",
            "'ok' AS status",
            "id AS reminder_id",
            "text",
            "1 AS added",
        )
        all_outcomes = add_outcomes.unionByName(self._keep(self._other_outcomes()))
        return self._with_counts(all_outcomes, chat_total="added").select(
            *columns, "chat_total", "text"
        )

    def stats_replies(self) -> DataFrame:
        """Return the chat's counts and completion rate as of each stats command."""
        events_expr = """stack(3,
            born, 1, int(completed),
            finished, 0, 1,
            died, -1, -int(completed OR finished IS NOT NULL)
        ) AS (at, added, done)"""
        changed = self._lives.filter("coalesce(born, finished, died) IS NOT NULL")
        deltas = (
            changed.selectExpr("chat_id", events_expr)
            .filter("at IS NOT NULL")
            .select("chat_id", "at.*", "added", "done")
        )
        events = deltas.unionByName(
            self.commands_named(STATS).select("seq", "ts", "chat_id"),
            allowMissingColumns=True,
        )
        counts = self._with_counts(events, total="added", completed="done").filter(
            "added IS NULL"
        )
        return with_completion_rate(
            counts.select("seq", "ts", "chat_id", "total", "completed")
        )

    def list_replies(self) -> DataFrame:
        """Return the chat's reminders as of each list command, newest first, with 1-based row number `n`.

        The command's argument selects the view, `shown`. An empty result yields one row with `n` = 0.
        """
        requests = self.commands_named(LIST).select(
            "seq", "ts", "chat_id", status_to_view(_requested_status()).alias("shown")
        )
        results = self._answered(requests, _list_small_chats, _list_hot_chats)
        return results.selectExpr("seq", "chat_id", "shown", *_ENTRY)

    def search_replies(self, count: int = SEARCH_RESULTS) -> DataFrame:
        """Return the latest `count` matches as of each search command, with 1-based row number `n`.

        A command without a term yields no rows, and one without matches yields one row with `n` = 0.
        """
        requests = self.commands_named(SEARCH).selectExpr(
            "seq", "ts", "chat_id", "args AS term"
        )
        results = self._answered(
            requests,
            partial(_search_small_chats, count),
            partial(_search_hot_chats, count),
        )
        return results.selectExpr("seq", "chat_id", "term", *_ENTRY)

    def commands_named(self, *names: str) -> DataFrame:
        """Return the distinct commands with the given names, including their `args`."""
        return self._commands.filter(col("command").isin(*names))

    def _answered(
        self, requests: DataFrame, small_chat_plan: _Plan, hot_chat_plan: _Plan
    ) -> DataFrame:
        """Route each request to a query plan based on its chat's size. Both plans produce the same rows."""
        lives = self._lives.withColumnsRenamed({"born": "since", "died": "until"})
        high_fanout_chats = self._busy_chats
        if high_fanout_chats is None:
            return small_chat_plan(requests, lives)
        small_inputs = (
            df.join(high_fanout_chats, "chat_id", "left_anti")
            for df in (requests, lives)
        )
        hot_inputs = (
            materialize(df.join(high_fanout_chats, "chat_id", "left_semi"))
            for df in (requests, lives)
        )
        return small_chat_plan(*small_inputs).unionByName(
            hot_chat_plan(*hot_inputs), allowMissingColumns=True
        )

    def _additions(self) -> DataFrame:
        adds = self.commands_named(ADD).filter("args <> ''")
        return adds.selectExpr(
            "seq", "ts", "chat_id", "bigint(NULL) AS user_id", "args AS text"
        )

    def _targeted(self) -> DataFrame:
        """Return the complete and delete commands that have a parseable `id`, with their log position `at`."""
        commands = (
            self.commands_named(COMPLETE, DELETE)
            .withColumn("id", typed_id(col("args")))
            .filter("id IS NOT NULL")
        )
        return commands.select(
            "id",
            "chat_id",
            log_order_key().alias("at"),
            (col("command") == DELETE).alias("deletes"),
        )

    def _owners_commands(self, rows: DataFrame) -> DataFrame:
        """Join each reminder to the complete and delete commands its chat sent after it was created."""
        return salted_join(
            self._targeted(), rows, ["id", "chat_id"], hot=self._hot_ids
        ).filter(is_after("at"))

    @cached_property
    def _hot_ids(self) -> HotKeys:
        return find_hot_keys(self._targeted(), ["id"])

    @cached_property
    def _hot_chats(self) -> HotKeys:
        return find_hot_keys(self._commands, ["chat_id"])

    @cached_property
    def _busy_chats(self) -> DataFrame | None:
        """The chats, if any, whose fan-out is too high to join list and search commands to reminders pairwise."""
        high_fanout_chats = materialize(
            find_high_fanout_keys(
                self.commands_named(LIST, SEARCH), self._lives, ["chat_id"]
            )
        )
        return (
            None
            if high_fanout_chats.isEmpty()
            else broadcast_if_small(high_fanout_chats)
        )

    @cached_property
    def _all_rows(self) -> DataFrame:
        """The initial state of all stored and newly added reminders; `born` is null for stored ones."""
        return self._stored.unionByName(
            build_new_reminders(self._additions(), self._id_before),
            allowMissingColumns=True,
        )

    @cached_property
    def _lives(self) -> DataFrame:
        """Each reminder's initial state, and when it was created (`born`), completed (`finished`) and deleted (`died`)."""
        first_commands = (
            self._owners_commands(self._all_rows.select("id", "chat_id", "born"))
            .groupBy("id")
            .agg(
                expr("min(at) AS first_command"),
                expr("min(at) FILTER (WHERE deletes) AS died"),
            )
        )
        finished_expr = (
            "if(completed OR first_command <=> died, NULL, first_command) AS finished"
        )
        lifecycles = self._all_rows.join(first_commands, "id", "left")
        return self._keep(
            lifecycles.selectExpr(
                "id",
                "chat_id",
                "text",
                "completed",
                "created_at",
                "born",
                finished_expr,
                "died",
            )
        )

    def _final_states(self) -> DataFrame:
        """Return each reminder's final state, which depends only on its owner's last complete and delete."""
        last_commands = (
            self._targeted()
            .groupBy("id", "chat_id")
            .agg(
                expr("max(at) FILTER (WHERE NOT deletes) AS last_complete"),
                expr("max(at) FILTER (WHERE deletes) AS last_delete"),
            )
        )
        completion_ts = when(is_after("last_complete"), col("last_complete.ts"))
        return self._all_rows.join(
            last_commands, ["id", "chat_id"], "left"
        ).withColumns(
            {
                "completed": col("completed") | completion_ts.isNotNull(),
                "completed_at": coalesce(completion_ts, "completed_at"),
                "updated_at": coalesce(completion_ts, "updated_at"),
            }
        )

    def _other_outcomes(self) -> DataFrame:
        """Return the status of each complete, delete and empty add, with `added` as the delta to its chat's total."""
        lifecycles = self._lives.selectExpr(
            "id", "chat_id AS owner", "text", "born", "died"
        )
        commands = self.commands_named(ADD, COMPLETE, DELETE).filter(
            f"command <> '{ADD}' OR args = ''"
        )
        joined = salted_join(
            commands.withColumn("id", typed_id(col("args"))), lifecycles, ["id"], "left"
        )
        reminder_exists = expr(
            "(born IS NULL OR born <= struct(ts, seq)) AND (died IS NULL OR died >= struct(ts, seq))"
        )
        return joined.withColumn("owner", when(reminder_exists, col("owner"))).select(
            "seq",
            "ts",
            "chat_id",
            "command",
            when(col("command") == ADD, "missing_text")
            .otherwise(_ownership_status())
            .alias("status"),
            col("id").alias("reminder_id"),
            expr("if(owner = chat_id, text, NULL) AS text"),
            expr("if(died = struct(ts, seq), -1, 0) AS added"),
        )

    @cached_property
    def _stored_counts(self) -> DataFrame:
        """Each chat's total (`added`) and completed (`done`) reminder counts before the replay."""
        counts = F.count("*").alias("added"), count_if("completed").alias("done")
        return self._keep(self._stored.groupBy("chat_id").agg(*counts))

    def _with_counts(self, steps: DataFrame, **delta_columns: str) -> DataFrame:
        """Add per-chat running totals after each step. `delta_columns` maps output names to `added` or `done`."""
        events = steps.withColumn("in_log", lit(True)).unionByName(
            self._stored_counts, allowMissingColumns=True
        )
        totals = {name: running_sum(column) for name, column in delta_columns.items()}
        return with_running_aggregates(
            events, ["chat_id"], LOG_ORDER, self._hot_chats, **totals
        ).filter("in_log")


def extract_referenced_ids(messages: DataFrame) -> DataFrame:
    """Return the `id` referenced by each complete and delete command, or null if it is missing or invalid."""
    commands = extract_commands(messages).filter(col("command").isin(COMPLETE, DELETE))
    return commands.select(typed_id(col("args")).alias("id"))


def check_ownership(messages: DataFrame, reminders: DataFrame) -> DataFrame:
    """Validate each complete and delete command against a table snapshot without applying it.

    `status` is one of `ok`, `missing_id`, `invalid_id`, `not_found` or `not_owner`.
    """
    commands = extract_commands(messages).filter(col("command").isin(COMPLETE, DELETE))
    owners = reminders.selectExpr("id AS reminder_id", "chat_id AS owner")
    joined = commands.withColumn("reminder_id", typed_id(col("args"))).join(
        owners, "reminder_id", "left"
    )
    return joined.select(
        "seq", "chat_id", "command", "reminder_id", _ownership_status().alias("status")
    )


def answer_list_requests(messages: DataFrame, reminders: DataFrame) -> DataFrame:
    """Return each list command's results from a table snapshot, newest first, with 1-based row number `n`."""
    commands = extract_commands(messages).filter(col("command") == LIST)
    requests = commands.select(
        "seq",
        "chat_id",
        _requested_status().alias("completed"),
        lit(0).alias("max_rows"),
    )
    return reminders_for_chats(materialize(requests), reminders)


def _list_small_chats(requests: DataFrame, lives: DataFrame) -> DataFrame:
    in_view = expr("""CASE shown
        WHEN 'all' THEN true
        WHEN 'active' THEN NOT completed AND (finished IS NULL OR finished > struct(ts, seq))
        WHEN 'completed' THEN completed OR finished < struct(ts, seq)
    END""")
    return point_in_time_join_pairwise(
        requests, lives, ["chat_id"], newest_first(), in_view
    )


def _list_hot_chats(requests: DataFrame, lives: DataFrame) -> DataFrame:
    join_keys = ["chat_id", "shown"]
    views_expr = """stack(3,
        'all', true, since, until,
        'active', NOT completed, since, coalesce(finished, until),
        'completed', completed OR finished IS NOT NULL, finished, until
    ) AS (shown, ever, since, until)"""
    intervals = (
        lives.selectExpr(*lives.drop("since", "until").columns, views_expr)
        .filter("ever")
        .drop("ever")
    )
    view_hashes = broadcast_if_small(
        requests.select(xxhash64(*join_keys).alias("view")).distinct()
    )
    requested_intervals = intervals.join(
        view_hashes, xxhash64(*join_keys) == col("view"), "left_semi"
    )
    return point_in_time_join(requests, requested_intervals, join_keys, newest_first())


def _search_small_chats(count: int, requests: DataFrame, lives: DataFrame) -> DataFrame:
    matches = point_in_time_join_pairwise(
        with_patterns(requests),
        lives,
        ["chat_id"],
        newest_first(),
        matches_pattern(lower("text")),
    )
    return matches.filter(col("n") <= count)


def _search_hot_chats(count: int, requests: DataFrame, lives: DataFrame) -> DataFrame:
    """Search recent adds first to resolve common, high fan-out terms, then search the full history for the rest."""
    recent_matches = materialize(_search_latest_adds(count, requests, lives))
    newer_than_stored = (
        "n > 0 AND (newest_stored IS NULL OR newest_stored < created_at)"
    )
    resolved_requests = (
        recent_matches.filter(col("n") == count).filter(newer_than_stored).select("seq")
    )
    fallback_matches = _search_full_history(
        count, materialize(requests.join(resolved_requests, "seq", "left_anti")), lives
    )
    return fallback_matches.unionByName(
        recent_matches.join(resolved_requests, "seq", "left_semi"),
        allowMissingColumns=True,
    )


def _search_latest_adds(count: int, requests: DataFrame, lives: DataFrame) -> DataFrame:
    """Return each request's top matches among the adds shortly before it, which outrank all earlier adds.

    Stored reminders can have any timestamp, so `newest_stored` holds their latest `created_at` per chat.
    """
    latest_stored = (
        lives.filter("since IS NULL")
        .groupBy("chat_id")
        .agg(F.max("created_at").alias("stored_at"))
    )
    adds = lives.filter("since IS NOT NULL").select("*", "since.*")
    events = adds.unionByName(requests, allowMissingColumns=True).unionByName(
        latest_stored, allowMissingColumns=True
    )
    aggregates = {
        "place": running_sum(lit(1)),
        "newest_stored": running_max("stored_at"),
    }
    numbered = materialize(
        with_running_aggregates(events, ["chat_id"], LOG_ORDER, **aggregates)
    )
    bucket = expr(f"place DIV {_STRETCH}")
    bucketed_requests = with_patterns(
        numbered.select(*requests.columns, "newest_stored", bucket.alias("stretch"))
    )
    texts = numbered.filter("id IS NOT NULL").select(
        *lives.columns, "place", lower("text").alias("lower_text")
    )
    candidates = texts.withColumn("stretch", explode(array(bucket, bucket + 1)))
    matches = point_in_time_join_pairwise(
        bucketed_requests,
        candidates,
        ["chat_id", "stretch"],
        newest_first(),
        matches_pattern(col("lower_text")),
    )
    return matches.filter(col("n") <= count).drop(
        "stretch", "place", "literal", "regex", "lower_text"
    )


def _search_full_history(
    count: int, requests: DataFrame, lives: DataFrame
) -> DataFrame:
    requests, matches = find_matches(
        requests,
        lives.drop("completed", "finished"),
        first_asked=F.min(log_order_key()),
        last_asked=F.max(log_order_key()),
    )
    ever_valid = "(since IS NULL OR since < last_asked) AND (until IS NULL OR until > first_asked)"
    always_valid = "(since IS NULL OR since < first_asked) AND (until IS NULL OR until > last_asked)"
    matches = matches.filter(ever_valid).withColumn("lasting", expr(always_valid))
    matches = prune_to_top_matches(
        matches.drop("first_asked", "last_asked"), lit(count), col("lasting")
    )
    top_matches = point_in_time_join_top_n(
        requests, materialize(matches), ["search"], newest_first(), count
    )
    return top_matches.join(
        lives.select("id", "text", "completed", "finished"), "id", "left"
    )


def _ownership_status() -> Column:
    """Return a command's validation status, given the `owner` of the matched reminder, if any."""
    return (
        when(expr("owner = chat_id"), "ok")
        .when(expr("owner IS NOT NULL"), "not_owner")
        .when(expr("args = ''"), "missing_id")
        .when(is_integer(col("args")), "not_found")
        .otherwise("invalid_id")
    )


def _requested_status() -> Column:
    """Parse a list command's argument into a `completed` filter: null for `all`, and false by default."""
    status_arg = lower("args")
    return when(status_arg != "all", status_arg.isin(*COMPLETED_WORDS))
