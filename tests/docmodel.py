"""A sequential model of document writes, one request at a time, for checking the set-based engine."""

from __future__ import annotations

import json


def _obj(text):
    if text is None:
        return None
    try:
        value = json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _canon(v):
    return json.dumps(v, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def apply_in_order(store_rows, write_rows, ops=None):
    """store_rows: (index_name, doc_id, version, source); write_rows: dicts of doc_writes columns.

    Returns ({req_id: (index_name, doc_id, result, version)}, {key: (version, dict_or_source)}).
    """
    state = {}
    for index_name, doc_id, version, source in store_rows:
        state[(index_name, doc_id)] = {"v": version, "obj": _obj(source), "src": source}
    results = {}
    for w in sorted(write_rows, key=lambda r: r["seq"]):
        op = w["op"]
        if ops is not None and op not in ops:
            continue
        key = (w["index_name"], w["doc_id"])
        cur = state.get(key)
        body, ups = _obj(w["body"]), _obj(w["upsert_body"])
        res, ver = "error", None
        patch = False
        if op == "index":
            if body is not None:
                if cur:
                    ver, res = cur["v"] + 1, "updated"
                else:
                    ver, res = 1, "created"
                state[key] = {"v": ver, "obj": body, "src": None}
        elif op == "delete":
            if cur:
                ver, res = cur["v"] + 1, "deleted"
                del state[key]
            else:
                res = "not_found"
        elif op == "update":
            if not cur:
                res = "not_found"
            elif body is None or cur["obj"] is None:
                res = "error"
            else:
                patch = True
        elif op == "upsert":
            if cur:
                if body is None or cur["obj"] is None:
                    res = "error"
                else:
                    patch = True
            elif ups is not None:
                ver, res = 1, "created"
                state[key] = {"v": 1, "obj": ups, "src": None}
        if patch:
            old = cur["obj"]
            changed = any(k not in old or _canon(old[k]) != _canon(v) for k, v in body.items())
            if changed:
                new = dict(old)
                new.update(body)
                cur["obj"], cur["v"], cur["src"] = new, cur["v"] + 1, None
                res, ver = "updated", cur["v"]
            else:
                res, ver = "noop", cur["v"]
        results[w["req_id"]] = (w["index_name"], w["doc_id"], res, ver)
    final = {k: (s["v"], s["obj"] if s["src"] is None else s["src"]) for k, s in state.items()}
    return results, final
