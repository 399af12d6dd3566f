"""Client for hosted language models that implement the chat completions API."""

import json
import time
from dataclasses import dataclass, field
from http import HTTPStatus
from urllib import request
from urllib.error import HTTPError

from pyspark.sql import SparkSession

SETTINGS_PREFIX = "spark.tallyhouse.assistant."


@dataclass(frozen=True)
class HostedModel:
    """Callable that returns a prompt's completion. System prompt and sampling defaults match the assistant bot."""

    url: str
    name: str
    token: str = field(default="", repr=False)
    instructions: str = "You are a helpful assistant."
    temperature: float = 0.7
    max_tokens: int = 500
    timeout_seconds: float = 60
    retry_delays: tuple[float, ...] = (1, 4)

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "HostedModel | None":
        """Build a client from `url`, `model` and `token` in the Spark config. Return None if `url` is unset."""
        url = spark.conf.get(SETTINGS_PREFIX + "url", None)
        if not url:
            return None
        return cls(
            url,
            spark.conf.get(SETTINGS_PREFIX + "model"),
            spark.conf.get(SETTINGS_PREFIX + "token", ""),
        )

    def __call__(self, prompt: str) -> str:
        for delay in self.retry_delays:
            try:
                return self._complete(prompt)
            except OSError as error:
                if not _is_retryable(error):
                    raise
                time.sleep(delay)
        return self._complete(prompt)

    def _complete(self, prompt: str) -> str:
        messages = [
            {"role": "system", "content": self.instructions},
            {"role": "user", "content": prompt},
        ]
        body = {
            "model": self.name,
            "messages": messages,
            "temperature": self.temperature,
            "max_tokens": self.max_tokens,
        }
        http_request = request.Request(
            self.url, json.dumps(body).encode(), {"Content-Type": "application/json"}
        )
        if self.token:
            http_request.add_unredirected_header(
                "Authorization", f"Bearer {self.token}"
            )
        with request.urlopen(http_request, timeout=self.timeout_seconds) as response:
            return json.load(response)["choices"][0]["message"]["content"].strip()


def _is_retryable(error: OSError) -> bool:
    """Return True for network errors, rate limiting (429) and server errors (5xx), but not other HTTP errors."""
    if not isinstance(error, HTTPError):
        return True
    return (
        error.code == HTTPStatus.TOO_MANY_REQUESTS
        or error.code >= HTTPStatus.INTERNAL_SERVER_ERROR
    )
