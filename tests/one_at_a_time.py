"""Reference implementations of the stateful jobs that process events sequentially in plain Python."""

import re
from collections import defaultdict
from datetime import timedelta


def deduplicate_and_sort(events: list[dict]) -> list[dict]:
    return sorted(
        {event["seq"]: event for event in events}.values(),
        key=lambda event: (event["ts"], event["seq"]),
    )


def matches_like(text: str, term: str) -> bool:
    """Return whether `text` matches the LIKE pattern `%term%` by tracking all reachable match positions."""
    positions = {0}
    for token in re.findall(r"\\?.", f"%{term}%", re.DOTALL):
        if token == "%":
            positions = set(range(min(positions, default=len(text) + 1), len(text) + 1))
        else:
            positions = {
                pos + 1
                for pos in positions
                if pos < len(text) and (token == "_" or token[-1] == text[pos])
            }
    return len(text) in positions


def tag_messages(
    messages: list[dict], session_seconds: int = 300, sweep_seconds: int = 60
) -> list[dict]:
    open_sessions, tags = {}, []
    for message in deduplicate_and_sort(messages):
        chat_id, text = message["chat_id"], message["text"]
        if chat_id is None or not text or message["chat_type"] != "private":
            continue
        session = open_sessions.pop(chat_id, None)
        expires_at = session and session["ts"] + timedelta(seconds=session_seconds)
        if (
            session is None
            or message["ts"].timestamp() // sweep_seconds
            > expires_at.timestamp() // sweep_seconds
        ):
            command_outcomes = {
                "/log-finance": "opened",
                "/help": "command",
                "/status": "command",
            }
            outcome = (
                command_outcomes.get(text.split()[0], "unknown")
                if text[0] == "/"
                else "plain"
            )
            session = message if outcome == "opened" else None
        elif message["ts"] > expires_at:
            outcome = "expired"
        elif text.lower() in {"edit", "change", "no", "n"}:
            outcome = "cancelled"
        else:
            digits = "".join(
                char
                for char in text.partition(",")[0]
                if char.isdecimal() or char == "."
            )
            is_amount = digits.isascii() and digits.count(".") < min(2, len(digits))
            outcome = "transaction" if "," in text and is_amount else "invalid"
        if outcome in {"opened", "transaction", "invalid"}:
            open_sessions[chat_id] = session
        tags.append(
            {
                "seq": message["seq"],
                "outcome": outcome,
                "open_seq": session and session["seq"],
            }
        )
    return tags


class ReminderTable:
    def __init__(self, reminders: list[dict]):
        self.rows = {row["id"]: dict(row) for row in reminders}
        self.last_id = max(self.rows, default=0)

    def of_chat(self, chat_id: int) -> list[dict]:
        chat_rows = [row for row in self.rows.values() if row["chat_id"] == chat_id]
        return sorted(
            chat_rows, key=lambda row: (row["created_at"], row["id"]), reverse=True
        )

    def insert(self, event: dict, text: str) -> None:
        self.last_id += 1
        defaults = {
            "completed": False,
            "completed_at": None,
            "created_at": event["ts"],
            "updated_at": event["ts"],
        }
        owner = {"chat_id": event["chat_id"], "user_id": event.get("user_id")}
        self.rows[self.last_id] = {
            "id": self.last_id,
            **owner,
            "text": text,
            **defaults,
        }

    def apply_call(self, call: dict) -> None:
        op = call["op"]
        row = self.rows.get(call["id"])
        text = (call["text"] or "").strip()
        patch_fields = {
            "chat_id",
            "user_id",
            "text",
            "completed",
            "completed_at",
        } & set(call["set_fields"] or [])
        updates_by_op = {
            "patch": {name: call[name] for name in patch_fields},
            "complete": {"completed": True, "completed_at": call["ts"]},
            "reopen": {"completed": False, "completed_at": None},
        }
        if op == "insert" and text and call["chat_id"] is not None:
            self.insert(call, text)
        elif op == "delete":
            self.rows.pop(call["id"], None)
        elif op == "delete_chat":
            self.rows = {
                row_id: record
                for row_id, record in self.rows.items()
                if record["chat_id"] != call["chat_id"]
            }
        elif row and op in updates_by_op:
            patched = row | updates_by_op[op]
            if patched != row and None not in (
                patched["chat_id"],
                patched["text"],
                patched["completed"],
            ):
                row.update(patched, updated_at=call["ts"])


def merge_calls(reminders: list[dict], calls: list[dict]) -> ReminderTable:
    table = ReminderTable(reminders)
    for call in deduplicate_and_sort(calls):
        table.apply_call(call)
    return table


def run_commands(
    reminders: list[dict], commands: list[dict]
) -> tuple[ReminderTable, dict[str, list[dict]]]:
    """Apply messages parsed into `command` and `args`; return the final table and the results by command name."""
    table = ReminderTable(reminders)
    results = defaultdict(list)
    for event in deduplicate_and_sort(commands):
        command, args, chat_rows = (
            event["command"],
            event["args"],
            table.of_chat(event["chat_id"]),
        )
        id_matches = [
            row
            for row in chat_rows
            if re.fullmatch("[+-]?[0-9]+", args) and row["id"] == int(args)
        ]
        if command == "reminderadd" and args:
            table.insert(event, args)
        elif command == "remindercomplete" and id_matches:
            id_matches[0].update(
                completed=True, completed_at=event["ts"], updated_at=event["ts"]
            )
        elif command == "reminderdelete" and id_matches:
            del table.rows[id_matches[0]["id"]]
        elif command == "reminderstats":
            results[command].append(
                {
                    "seq": event["seq"],
                    "total": len(chat_rows),
                    "completed": sum(row["completed"] for row in chat_rows),
                }
            )
        elif command == "reminderlist":
            statuses = {"all": [True, False], "completed": [True], "done": [True]}.get(
                args.lower(), [False]
            )
            results[command] += _number_result_rows(
                event, [row for row in chat_rows if row["completed"] in statuses]
            )
        elif command == "remindersearch" and args:
            results[command] += _number_result_rows(
                event,
                [
                    row
                    for row in chat_rows
                    if matches_like(row["text"].lower(), args.lower())
                ][:10],
            )
    return table, results


def _number_result_rows(request: dict, rows: list[dict]) -> list[dict]:
    numbered_rows = [
        {"n": n, "id": row["id"], "completed": row["completed"]}
        for n, row in enumerate(rows, 1)
    ]
    return [
        {"seq": request["seq"], **row}
        for row in numbered_rows or [{"n": 0, "id": None, "completed": None}]
    ]


def build_edited_grid(tables: dict[str, list[dict]], edits: list[dict]) -> list[dict]:
    """Apply the edits and return one row per (choice, criterion) pair, with names, positions and cell values."""
    axis_ids, names = defaultdict(list), {}
    for axis, table in (("choice", "matrix_choices"), ("criterion", "matrix_criteria")):
        for row in sorted(
            tables[table],
            key=lambda row, axis=axis: (row["position"], row[f"{axis}_id"]),
        ):
            axis_ids[row["matrix_id"], axis].append(row[f"{axis}_id"])
            names[row["matrix_id"], axis, row[f"{axis}_id"]] = row["name"]
    cells = defaultdict(
        dict,
        {
            (c["matrix_id"], c["choice_id"], c["criterion_id"]): dict(c)
            for c in tables["matrix_cells"]
        },
    )

    for edit in deduplicate_and_sort(edits):
        matrix_id, (action, _, target) = edit["matrix_id"], edit["op"].partition("_")
        choices, criteria = (
            axis_ids[matrix_id, "choice"],
            axis_ids[matrix_id, "criterion"],
        )
        if action == "set":
            cells[matrix_id, edit["choice_id"], edit["criterion_id"]][target] = edit[
                target
            ]
        elif action == "move" and edit["position"] is not None:
            swap_index = edit["position"] - (target == "up")
            if 0 <= swap_index < len(choices) - 1:
                choices.insert(swap_index, choices.pop(swap_index + 1))
        elif (
            action in ("add", "delete")
            and (item_id := edit[f"{target}_id"]) is not None
        ):
            item_ids = axis_ids[matrix_id, target]
            cell_keys = (
                [(matrix_id, item_id, criterion_id) for criterion_id in criteria]
                if target == "choice"
                else [(matrix_id, choice_id, item_id) for choice_id in choices]
            )
            if action == "add" and item_id not in item_ids:
                item_ids.append(item_id)
                names[matrix_id, target, item_id] = (
                    f"{'Choice' if target == 'choice' else 'Criteria'} {len(item_ids)}"
                )
                cells.update({key: {"grade": 5, "notes": ""} for key in cell_keys})
            elif action == "delete" and item_id in item_ids:
                item_ids.remove(item_id)
                cells.update({key: {} for key in cell_keys})

    return [
        {
            "matrix_id": matrix_id,
            "choice_id": choice_id,
            "criterion_id": criterion_id,
            "choice_name": names[matrix_id, "choice", choice_id],
            "choice_position": choice_position,
            "criterion_name": names[matrix_id, "criterion", criterion_id],
            "criterion_position": criterion_position,
            "grade": cells[matrix_id, choice_id, criterion_id].get("grade"),
            "notes": cells[matrix_id, choice_id, criterion_id].get("notes"),
        }
        for matrix_id in {matrix_id for matrix_id, _ in axis_ids}
        for choice_position, choice_id in enumerate(axis_ids[matrix_id, "choice"])
        for criterion_position, criterion_id in enumerate(
            axis_ids[matrix_id, "criterion"]
        )
    ]
