"""Stands in for the orders API in tests: made-up replies from a folder instead of requests."""

from __future__ import annotations

import json
import os


class RecordedReplies:
    """Answers each page with its replies in turn, the last one again and again; status 0 breaks the connection."""

    def __init__(self, options):
        self.root, self.calls = options["base_url"], {}

    def get(self, business_date: str, status: int, page: int) -> tuple[int, str]:
        path = os.path.join(self.root, f"{business_date}-{page}.json")
        if not os.path.exists(path):
            return 404, '{"message":"not found"}'
        with open(path, encoding="utf-8") as file:
            replies = json.load(file)
        turn = self.calls[page] = self.calls.get(page, -1) + 1
        code, body = replies[min(turn, len(replies) - 1)]
        if code == 0:
            raise ConnectionResetError("connection lost")
        return code, body
