"""Test webhook decoding and assistant replies. Payloads, chats and the API token are synthetic."""

import io
import json
from urllib import request
from urllib.error import HTTPError

import pytest

from tallyhouse.operators.chat import webhooks
from tallyhouse.operators.chat.assistant import FALLBACK_REPLY
from tallyhouse.plans import chat
from tallyhouse.schemas import WEBHOOK_POSTS
from tallyhouse.sources.language_model import SETTINGS_PREFIX, HostedModel
from tests.helpers import at, make_df, settings, to_sorted_tuples, write_file

MALFORMED_BODIES = [
    *(
        None,
        "",
        "null",
        "[]",
        "[{}]",
        "7",
        '"{}"',
        "{",
        "{} x",
        "{}{}",
        "{}}",
        "{}]",
        '{}, "a": 1',
        '{}], "a": [1',
    ),
    *(
        "{'update_id': 1}",
        '{"update_id": 01}',
        '{"a": NaN}',
        '{"a": 1,}',
        '{"a": "tab\there"}',
    ),
    *(json.dumps({"update_id": value}) for value in ("1", 1.0, True, 2**63, [1])),
    *(
        json.dumps({"message": value})
        for value in ("", [], {"chat": []}, {"text": 5}, {"chat": {"type": {}}})
    ),
    *(
        json.dumps({"message": {"entities": value}})
        for value in ({}, [1], [None], [{"type": 1}], [{"offset": 2**31}])
    ),
]
EMPTY_BODIES = [
    "{}",
    ' {"message": null}\n',
    '{"Message": {"text": "a"}}',
    '{"message": {"text": null, "entities": null}}',
    '{"fault": 1}',
]
VALID_BODIES = [
    '{"message": {"text": " "}}',
    '{"a": 1, "a": 2, "message": {"text": "a", "text": "a"}}',
]


def posts(bodies) -> list[dict]:
    return [
        {"seq": seq, "ts": at(seq), "bot": "assistant", "body": body}
        for seq, body in enumerate(bodies)
    ]


def update(chat_type: str, text: str, *entities: dict) -> str:
    return json.dumps(
        {
            "message": {
                "chat": {"id": 1, "type": chat_type},
                "text": text,
                "entities": entities,
            }
        }
    )


def test_body_must_be_single_json_object_matching_schema(spark):
    expected = (
        dict.fromkeys(MALFORMED_BODIES, "malformed")
        | dict.fromkeys(EMPTY_BODIES, "empty")
        | dict.fromkeys(VALID_BODIES, "ok")
    )
    decoded_rows = to_sorted_tuples(
        webhooks.decode_posts(make_df(spark, posts(expected), WEBHOOK_POSTS)),
        "seq",
        "status",
        "body",
    )
    assert {
        body: status
        for body, (_, status, _) in zip(expected, decoded_rows, strict=True)
    } == expected
    assert [body for _, _, body in decoded_rows] == MALFORMED_BODIES + [None] * (
        len(EMPTY_BODIES) + len(VALID_BODIES)
    )


def test_strings_are_unescaped_and_missing_values_get_defaults(spark):
    bodies = [update("group", '🎂 "é"\n', {"length": 2}), "{}"]
    decoded_df = webhooks.decode_posts(make_df(spark, posts(bodies), WEBHOOK_POSTS))
    assert to_sorted_tuples(decoded_df, "seq", "chat_type", "text", "entities") == [
        (0, "group", '🎂 "é"\n', [{"type": None, "offset": None, "length": 2}]),
        (1, None, "", []),
    ]


def test_group_message_requires_mention_entity_matching_bot_name(spark):
    def make_mention(**span: int) -> dict:
        return {"type": "mention", **span}

    accepted_bodies = [
        update("private", "hi"),
        update(
            "group",
            "🎂 @Bot",
            make_mention(offset=0, length=1),
            make_mention(offset=2, length=99),
        ),
        update("supergroup", "@bot!", make_mention(length=4)),
    ]
    ignored_bodies = [
        update("group", "hi @bot"),
        update(
            "group",
            "@bot",
            make_mention(offset=-4, length=4),
            make_mention(offset=0),
            {"type": "url", "length": 4},
        ),
        update("supergroup", "@bots", make_mention(offset=0, length=5)),
        update("channel", "@bot", make_mention(offset=0, length=4)),
    ]
    inbox_df = chat.assistant_inbox(
        make_df(spark, posts(accepted_bodies + ignored_bodies), WEBHOOK_POSTS), "BOT"
    )
    assert to_sorted_tuples(inbox_df, "seq", "reason") == [
        (0, "private"),
        (1, "mention"),
        (2, "mention"),
    ]


def test_assistant_queues_without_model_deduplicates_prompts_and_falls_back_on_error(
    spark, tmp_path
):
    prompt_log_path = tmp_path / "asked.txt"

    def fake_model(prompt: str) -> str:
        with open(prompt_log_path, "a") as log_file:
            log_file.write(prompt + "\n")
        return {"ping": "pong"}[prompt]

    source_path = write_file(
        tmp_path / "posts.parquet",
        posts(update("private", text) for text in ("ping", "ping", "?")),
        WEBHOOK_POSTS,
    )
    store_without_model = chat.answer_assistant_inbox(
        spark, source_path, str(tmp_path / "out"), "bot"
    )
    assert (
        store_without_model.read("outbox").count(),
        store_without_model.read("unasked").count(),
    ) == (0, 3)
    for _ in range(2):
        store = chat.answer_assistant_inbox(
            spark, source_path, str(tmp_path / "out"), "bot", fake_model
        )
    assert to_sorted_tuples(store.read("outbox"), "seq", "answered", "reply") == [
        (0, True, "pong"),
        (1, True, "pong"),
        (2, False, FALLBACK_REPLY),
    ]
    assert sorted(prompt_log_path.read_text().split()) == ["?", "ping"]
    assert store.read("unasked").isEmpty()


def test_hosted_model_retries_only_transient_errors(monkeypatch):
    sent_requests, statuses = [], [429, 503, 200, 401]

    def fake_urlopen(http_request, timeout):
        sent_requests.append(http_request)
        status = statuses.pop(0)
        if status != 200:
            raise HTTPError(http_request.full_url, status, "refused", None, None)
        return io.StringIO(
            json.dumps({"choices": [{"message": {"content": " hello\n"}}]})
        )

    monkeypatch.setattr(request, "urlopen", fake_urlopen)
    model = HostedModel(
        "https://models.example/chat", "small", "made-up-token", retry_delays=(0, 0)
    )
    assert model("hi") == "hello"
    assert json.loads(sent_requests[0].data)["messages"][-1] == {
        "role": "user",
        "content": "hi",
    }
    assert sent_requests[0].get_header("Authorization") == "Bearer made-up-token"
    with pytest.raises(HTTPError):
        model("hi")
    assert len(sent_requests) == 4


def test_hosted_model_loads_from_spark_config(spark):
    assert HostedModel.from_settings(spark) is None
    config = {
        "url": "https://models.example/chat",
        "model": "small",
        "token": "made-up-token",
    }
    with settings(
        spark, {SETTINGS_PREFIX + key: value for key, value in config.items()}
    ):
        model = HostedModel.from_settings(spark)
    assert model == HostedModel(*config.values())
    assert "made-up-token" not in repr(model)
