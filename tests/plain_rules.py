"""The sync rules in plain Python over small tables, to compare jobs with."""

import json
from collections import defaultdict

from syncweave import settings

AS_OF = settings.DEFAULT_AS_OF
OUTBOX = ["row_id", "object_type", "remote_id", "business_key", "business_key_property", "properties", "last_changed_at",
          "sync_attempted_at", "sync_succeeded_at", "sync_status", "sync_error", "retry_count"]


def table(con, name):
    rel = con.execute(f"SELECT * FROM {name}")
    names = [d[0] for d in rel.description]
    return [dict(zip(names, r)) for r in rel.fetchall()]


def outbox(con):
    return {r["row_id"]: {c: r[c] for c in OUTBOX} for r in table(con, "change_rows")}


def bag(text):
    """A JSON object without repeated keys, or null."""
    def once(pairs):
        if len({k for k, _ in pairs}) < len(pairs):
            raise ValueError("repeated key")
        return dict(pairs)
    try:
        value = json.loads(text, object_pairs_hook=once, parse_constant=lambda x: 1 / 0)
    except (ValueError, ZeroDivisionError):
        return None
    return value if isinstance(value, dict) else None


def identity(row):
    if row["remote_id"]:
        return row["remote_id"], None
    if row["business_key"] and row["business_key_property"]:
        return row["business_key"], row["business_key_property"]
    return None, None


class Rules:
    def __init__(self, con):
        self.maps = {(m["object_type"], m["source_key"]): m["dest_key"] for m in table(con, "property_maps") if m["enabled"]}
        self.records = table(con, "crm_records")
        self.by_id, self.by_key = defaultdict(set), defaultdict(set)
        for r in self.records:
            self.by_id[r["object_type"], r["target_id"]].add(r["target_id"])
            for k, v in dict(r["properties"]).items():
                self.by_key[r["object_type"], k, v].add(r["target_id"])

    def mapped(self, row):
        """(source key, destination, value) of every mapped value, or null for an unusable bag."""
        values = bag(row["properties"])
        return None if values is None else [(k, self.maps[row["object_type"], k], v) for k, v in values.items()
                                            if v is not None and (row["object_type"], k) in self.maps]

    def skip_reason(self, row):
        mapped = self.mapped(row)
        return ("bad_json" if mapped is None else "empty_properties" if not mapped
                else "no_identity" if identity(row)[0] is None else None)

    def matches(self, row):
        key, prop = identity(row)
        return self.by_id[row["object_type"], key] if prop is None else self.by_key[row["object_type"], prop, key]


def number(text):
    return int(float(text)) if float(text).is_integer() else float(text)


def same(frame, rows, json_columns=(), skip=()):
    """Compare a result with expected rows (dicts) as multisets."""
    def norm(name, value):
        if name in json_columns and value is not None:
            return json.dumps(json.loads(value, parse_float=number), sort_keys=True)
        return round(value.timestamp() * 1e6) if hasattr(value, "timestamp") else value

    columns = [c for c in frame.columns if c not in skip]
    order = lambda row: tuple((x is not None, str(x)) for x in row)
    got = sorted((tuple(norm(c, r[c]) for c in columns) for r in frame.toLocalIterator()), key=order)
    want = sorted((tuple(norm(c, r[c]) for c in columns) for r in rows), key=order)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, [(c, a, b) for c, a, b in zip(columns, g, w) if a != b]
