"""Plain-Python versions of the record rules, used as the expected side of tests."""

from __future__ import annotations

import json
import re

INT64 = (-(2**63), 2**63 - 1)

BUSINESS_STRINGS = ("business_id", "name", "full_address", "city", "state")
BUSINESS_DOUBLES = ("latitude", "longitude")
REVIEW_STRINGS = ("review_id", "business_id", "user_id", "date", "text")
VOTES = ("funny", "useful", "cool")

_DECODER = json.JSONDecoder(parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))


def _object(value: str):
    s = value.lstrip(" \t\n\r")
    if not s.startswith("{"):
        return None
    try:
        obj, _ = _DECODER.raw_decode(s)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def _is_int64(v) -> bool:
    return type(v) is int and INT64[0] <= v <= INT64[1]


def _string_ok(v) -> bool:
    return isinstance(v, str) or (isinstance(v, (int, float)) and not isinstance(v, bool))


def business_status(value: str) -> str:
    obj = _object(value)
    if obj is None:
        return "malformed"
    bad = any(obj.get(k) is not None and not _string_ok(obj[k]) for k in BUSINESS_STRINGS)
    bad |= any(
        obj.get(k) is not None and (isinstance(obj[k], bool) or not isinstance(obj[k], (int, float)))
        for k in BUSINESS_DOUBLES
    )
    bad |= obj.get("review_count") is not None and not _is_int64(obj["review_count"])
    if bad:
        return "malformed"
    required = BUSINESS_STRINGS + BUSINESS_DOUBLES + ("review_count",)
    return "incomplete" if any(obj.get(k) is None for k in required) else "ok"


def business_record(value: str) -> tuple:
    obj = _object(value)
    return tuple(
        [_text(obj[k]) for k in BUSINESS_STRINGS]
        + [float(obj["latitude"]), float(obj["longitude"]), obj["review_count"]]
    )


def review_status(value: str) -> str:
    obj = _object(value)
    if obj is None:
        return "malformed"
    bad = any(obj.get(k) is not None and not _string_ok(obj[k]) for k in REVIEW_STRINGS)
    bad |= obj.get("stars") is not None and not _is_int64(obj["stars"])
    votes = obj.get("votes")
    if votes is not None:
        if not isinstance(votes, dict):
            bad = True
        else:
            bad |= any(votes.get(k) is not None and not _is_int64(votes[k]) for k in VOTES)
    if bad:
        return "malformed"
    if any(obj.get(k) is None for k in REVIEW_STRINGS + ("stars", "votes")):
        return "incomplete"
    return "incomplete" if any(votes.get(k) is None for k in VOTES) else "ok"


def review_record(value: str) -> tuple:
    obj = _object(value)
    return (
        _text(obj["review_id"]),
        _text(obj["business_id"]),
        _text(obj["user_id"]),
        obj["stars"],
        _text(obj["date"]),
        _text(obj["text"]),
    ) + tuple(obj["votes"][k] for k in VOTES)


def _text(v) -> str:
    return v if isinstance(v, str) else json.dumps(v)


TOKEN = re.compile(r"[^ \t\n\r\f]+")


def tokens(text: str) -> list[str]:
    return TOKEN.findall(text)


COUNT_LINE = re.compile(r"^(?:(.*)[ \t\f])?([+-]?[0-9]+)[ \t\f]*\Z", re.S)


def parse_count_line(line: str):
    m = COUNT_LINE.match(line)
    if not m:
        raise ValueError(line)
    total = int(m.group(2))
    if not INT64[0] <= total <= INT64[1]:
        raise ValueError(line)
    return (m.group(1) or "", total)
