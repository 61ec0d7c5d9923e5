"""Row-by-row Python reference implementations of the jobs that cannot be expressed in SQL."""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Hashable, Iterable
from datetime import datetime

from tests.support import Dataset, utc


def is_valid_text(text: str | None) -> bool:
    return text is not None and not text[120:].strip(" ")


def is_valid_user(full_name: str | None, email: str | None, age: int | None) -> bool:
    return (
        is_valid_text(full_name)
        and is_valid_text(email)
        and (age is None or -(2**31) <= age < 2**31)
    )


def losing_turns(claims: Iterable[tuple[int, str]]) -> set[int]:
    keys_by_turn = defaultdict(set)
    committed_keys = set()
    rejected_turns = set()
    for turn, key in claims:
        keys_by_turn[turn].add(key)
    for turn in sorted(keys_by_turn):
        if keys_by_turn[turn] & committed_keys:
            rejected_turns.add(turn)
        else:
            committed_keys |= keys_by_turn[turn]
    return rejected_turns


def find_connected_components(edges: Iterable[tuple[Hashable, Hashable]]) -> list[set]:
    neighbours, components = defaultdict(set), []
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    unvisited = set(neighbours)
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in neighbours[node]
            } - component
        unvisited -= component
        components.append(component)
    return components


def strict_verdicts(data: Dataset) -> list[tuple]:
    stored_emails = {user.email for user in data.rows("stored_users")}
    batches = defaultdict(list)
    batch_by_email = {}
    verdicts = []
    for offer in data.arrivals("user_offers"):
        batches[offer.batch_id].append(offer)
    for batch_index, (batch_id, offers) in enumerate(batches.items()):
        emails = {(offer.email or "")[:120] for offer in offers}
        conflicting_batch_id = None
        if not all(
            is_valid_user(offer.full_name, offer.email, offer.age) for offer in offers
        ):
            verdict = "invalid"
        elif len(emails) < len(offers):
            verdict = "repeat_in_batch"
        elif emails & stored_emails:
            verdict = "already_stored"
        elif conflicting_emails := emails & batch_by_email.keys():
            verdict = "taken"
            conflicting_batch_id = min(
                batch_by_email[email] for email in conflicting_emails
            )[1]
        else:
            verdict = "committed"
            batch_by_email.update(dict.fromkeys(emails, (batch_index, batch_id)))
        verdicts.append((batch_id, verdict, len(offers), conflicting_batch_id))
    return verdicts


def restore_outcomes(data: Dataset) -> list[tuple]:
    stored_users = data.rows("stored_users")
    ids = {user.id for user in stored_users}
    emails = {user.email for user in stored_users}
    outcomes = []
    for row in sorted(data.rows("user_dumps"), key=lambda row: (row.origin, row.id)):
        outcome = (
            "id_taken"
            if row.id in ids
            else "email_taken" if row.email in emails else "inserted"
        )
        if outcome == "inserted":
            ids.add(row.id)
            emails.add(row.email)
        outcomes.append((row.origin, row.id, row.email, outcome))
    return outcomes


def identity_groups(data: Dataset) -> list[tuple]:
    edges = []
    for entry in data.rows("contact_entries"):
        edges.append((entry.ord, entry.ord))
        for column in ("name", "email"):
            if normalized := (getattr(entry, column) or "").strip(" ").lower():
                edges.append((entry.ord, (column, normalized)))
    groups = [
        sorted(node for node in component if isinstance(node, int))
        for component in find_connected_components(edges)
    ]
    return [(ord_, group[0], len(group)) for group in groups for ord_ in group]


def parse_csv_fields(line: str | None) -> list[str | None] | None:
    """Parse a CSV line into three fields, or return ``None`` if it is malformed."""
    raw_fields, quote_count = [""], 0
    for character in line or "":
        quote_count += character == '"'
        if character == "," and quote_count % 2 == 0:
            raw_fields.append("")
        else:
            raw_fields[-1] += character
    fields = []
    for text in raw_fields:
        if '"' not in text:
            fields.append(text or None)
        elif (
            len(text) > 1
            and text[0] == text[-1] == '"'
            and '"' not in text[1:-1].replace('""', "")
        ):
            fields.append(text[1:-1].replace('""', '"'))
        else:
            return None
    return fields if len(fields) == 3 else None


def csv_statuses(data: Dataset) -> list[tuple]:
    stored_users = data.rows("stored_users")
    emails = {user.email for user in stored_users}
    last_id = max((user.id for user in stored_users), default=0)
    seen_files, statuses = set(), []
    for row in data.arrivals("user_csv_lines"):
        if row.file_name not in seen_files:
            seen_files.add(row.file_name)
            continue
        fields, user = parse_csv_fields(row.line), (None,) * 4
        name, email, age = fields or (None,) * 3
        if fields is None:
            status = "malformed"
        elif age is not None and not re.fullmatch("[+-]?[0-9]+", age):
            status = "invalid"
        elif not is_valid_user(name, email, age and int(age)):
            status = "invalid"
        else:
            last_id += 1
            status = "skipped" if email[:120] in emails else "inserted"
            if status == "inserted":
                emails.add(email[:120])
                user = (last_id, name[:120], email[:120], age and int(age))
        statuses.append((row.ord, row.file_name, status, *user))
    return statuses


def parse_json_visit(line: str | None) -> tuple[str, str | None, datetime | None]:
    """Parse a JSON line and return its status, plus its message and optional timestamp if it is valid."""
    try:
        visit = json.loads(line or "", parse_constant=int)
    except ValueError:
        visit = None
    if not isinstance(visit, dict):
        return "malformed", None, None
    if not isinstance(visit.get("message"), str):
        return "bad_message", None, None
    if "created_at" not in visit:
        return "inserted", visit["message"], None
    if (raw_timestamp := visit["created_at"]) is None:
        return "null_time", None, None
    timestamp_pattern = (
        r"\d{4}-\d\d-\d\dT\d\d:\d\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)"
    )
    if not isinstance(raw_timestamp, str) or not re.fullmatch(
        timestamp_pattern, raw_timestamp, re.ASCII
    ):
        return "bad_time", None, None
    try:
        return (
            "inserted",
            visit["message"],
            datetime.strptime(
                raw_timestamp, f"%Y-%m-%dT%H:%M:%S{'.%f' * ('.' in raw_timestamp)}%z"
            ),
        )
    except ValueError:
        return "bad_time", None, None


def json_statuses(data: Dataset) -> list[tuple]:
    last_id = max((visit.id for visit in data.rows("stored_visits")), default=0)
    statuses = []
    for row in data.arrivals("visit_json_lines"):
        status, message, created_at = parse_json_visit(row.line)
        if status == "inserted":
            last_id += 1
            statuses.append(
                (row.ord, status, last_id, message, created_at or utc(2025, 4, 1))
            )
        else:
            statuses.append((row.ord, status, None, None, None))
    return statuses
