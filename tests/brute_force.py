"""Naive reference implementations of logic that SQL can't express: CSV parsing, text cleaning and AUC."""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from decimal import ROUND_HALF_EVEN, Decimal

import numpy as np
from holdfast.schema import STANDARD_HEADINGS


@dataclass
class CsvFile:
    """An input CSV file, parsed one character at a time."""

    path: str
    data: bytes

    def __post_init__(self) -> None:
        self.encoding, self.records, self.is_open = None, [], False
        if self.path.endswith(".csv") and "/" not in self.path:
            valid_encodings = (
                name
                for name in ("utf-8", "gbk")
                if self.data.decode(name, "ignore").encode(name) == self.data
            )
            self.encoding = next(valid_encodings, "latin1")
            self._read(
                self.data.decode(
                    "utf-8-sig" if self.encoding == "utf-8" else self.encoding
                )
            )
        self.headings = self.records[0] if self.records else []

    def _read(self, text: str) -> None:
        fields, state = [""], "line start"
        for char in re.findall(r"(?s)\r\n|.", text) + ["\n"]:
            if state == "quoted" and char == '"':
                state = "after quote"
            elif state == "quoted" or (state == "after quote" and char == '"'):
                fields[-1], state = fields[-1] + char, "quoted"
            elif char == '"' and state.endswith("start"):
                state = "quoted"
            elif char == ",":
                fields, state = [*fields, ""], "field start"
            elif char.endswith("\n"):
                self.records += [fields] * (state != "line start")
                fields, state = [""], "line start"
            else:
                fields[-1], state = fields[-1] + char, "plain"
        self.is_open = state == "quoted"

    @property
    def standard_names(self) -> list[str | None]:
        unmatched = {name.lower(): name for name in STANDARD_HEADINGS.values()}
        return [unmatched.pop(header.strip().lower(), None) for header in self.headings]

    @property
    def status(self) -> str:
        if self.encoding is None:
            return "ignored"
        if self.is_open or any(
            len(record) > len(self.headings) for record in self.records
        ):
            return "malformed"
        if not self.records:
            return "empty"
        return "loaded" if "Churn" in self.standard_names else "no_label"

    def audit(self) -> tuple:
        shape = (
            (len(self.records) - 1, len(self.headings))
            if self.status == "loaded"
            else (None, None)
        )
        return self.path, self.status, self.encoding, *shape

    def rows(self) -> list[dict]:
        rows = []
        for record_no, record in enumerate(
            self.records[1:] if self.status == "loaded" else [], 1
        ):
            fields = dict(zip(self.standard_names, record))
            row = {
                column: fields.get(header) or None
                for column, header in STANDARD_HEADINGS.items()
            }
            rows.append(
                {
                    "source_name": self.path.removesuffix(".csv"),
                    "record_no": record_no,
                    **row,
                }
            )
        return rows


def extract_answer(reply: dict) -> str | None:
    try:
        body = json.loads(reply["reply_body"] or "")
    except ValueError:
        return None
    match reply["http_status"], body:
        case 200, {"choices": [{"message": {"content": str(text)}}, *_]}:
            return text
    return None


def get_latest_answers(replies: list[dict]) -> dict[str, dict]:
    """Return the latest valid reply for each customer."""
    sorted_replies = sorted(
        replies, key=lambda reply: (reply["replied_at"], reply["reply_id"])
    )
    return {
        reply["customer_id"]: reply
        for reply in sorted_replies
        if extract_answer(reply) is not None
    }


def round_half_even(value: float | Decimal, places: int) -> float:
    return float(Decimal(str(value)).quantize(Decimal(10) ** -places, ROUND_HALF_EVEN))


def get_risk_level(proba: float) -> str:
    return ("LOW", "MEDIUM", "HIGH")[(proba >= 0.30) + (proba >= 0.55)]


def pairwise_auc(rows: list) -> float:
    """Compute the AUC from `label` and `churn_proba` by comparing every positive-negative pair."""
    negatives, positives = (
        np.array([row["churn_proba"] for row in rows if row["label"] == label])
        for label in (0, 1)
    )
    return float((np.sign(positives[:, None] - negatives).mean() + 1) / 2)
