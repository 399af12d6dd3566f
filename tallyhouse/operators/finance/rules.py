"""Rules for opening and closing sessions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lower

from tallyhouse.functions.commands import extract_slash_command
from tallyhouse.functions.times import add_seconds, floor_time


@dataclass(frozen=True)
class SessionRules:
    """Session commands and timeouts. The defaults match the finance bot.

    A chat has at most one open session, whose deadline is fixed when it opens. The session ends on
    a cancel word, the first message after the deadline (which is discarded), or the first cleanup
    sweep after the deadline. Commands inside a session are treated as ordinary text, so repeating
    the opening command does not restart it.
    """

    opener: str = "log-finance"
    other_commands: tuple[str, ...] = ("help", "status")
    cancel_words: tuple[str, ...] = ("edit", "change", "no", "n")
    lifetime_seconds: int = 300
    sweep_seconds: int = 60

    @classmethod
    def from_registry(cls, registry: DataFrame, bot: str = "finance") -> "SessionRules":
        """Build rules from the command registry. The bot must have exactly one session-opening command."""
        commands = registry.filter(col("bot") == bot).orderBy("command_name").collect()
        openers = [command for command in commands if command.needs_session]
        if len(openers) != 1:
            raise ValueError(
                f"Bot {bot!r} has {len(openers)} commands that open a session; it must have one."
            )
        other_commands = tuple(
            command.command_name for command in commands if not command.needs_session
        )
        return cls(
            openers[0].command_name,
            other_commands,
            lifetime_seconds=60 * (openers[0].timeout_minutes or 0),
        )

    def is_opener(self, text: Column) -> Column:
        return extract_slash_command(text).eqNullSafe(self.opener)

    def is_cancel(self, text: Column) -> Column:
        return lower(text).isin(*self.cancel_words)

    def deadline(self, opened_at: Column | str) -> Column:
        """Return the last timestamp at which the session accepts a message."""
        return add_seconds(opened_at, self.lifetime_seconds)

    def swept_at(self, opened_at: Column | str) -> Column:
        """Return the first sweep time strictly after the deadline. Sweeps precede messages with the same timestamp."""
        return add_seconds(
            self.last_sweep(self.deadline(opened_at)), self.sweep_seconds
        )

    def last_sweep(self, timestamp: Column | str) -> Column:
        return floor_time(timestamp, self.sweep_seconds)


DEFAULT_RULES = SessionRules()
