"""Plain-Python versions of the jobs, one delivery or call at a time."""

import io
import json
import zipfile


def validate(name, data):
    if name.endswith("/"):
        return "directory", None
    if not data:
        return "empty", None
    try:
        text = data.decode("utf-8")
    except UnicodeDecodeError:
        return "not_utf8", None
    if text.startswith("﻿"):
        text = text[1:]
    try:
        value = json.loads(text)
    except ValueError:
        return "not_json", None
    if not isinstance(value, list):
        return "not_array", None
    if any(not isinstance(e, dict) for e in value):
        return "bad_element", None
    for e in value:
        a = e.get("amount")
        if a is not None and type(a) is not float:
            return "bad_type", None
    return None, value


def members(content):
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        out = {}
        for info in zf.infolist():
            out[info.orig_filename] = zf.read(info)
        return out
    except Exception:
        return None


def is_archive(path, length):
    name = path.rsplit("/", 1)[-1]
    return name.endswith(".zip") and name[:1] not in ("_", ".") and length > 0


def as_row(source, rec):
    def text(v):
        if v is None or isinstance(v, str):
            return v
        return json.dumps(v)

    a = rec.get("amount")
    return (text(rec.get("order_id")), text(rec.get("customer")), "nan" if a != a else a, source)


def ingest(deliveries, exactly_once=True):
    """Deliveries (path, time, length, content) one by one, in time order."""
    rows = sorted((d for d in deliveries if is_archive(d[0], d[2])), key=lambda d: d[1])
    done, committed, table = set(), set(), []
    for path, _t, _n, content in rows:
        if path in done:
            continue
        archive = path.rsplit("/", 1)[-1]
        ms = members(content)
        if ms is None:
            continue
        stopped = False
        for name in sorted(ms, key=lambda s: s.encode("utf-8")):
            reason, recs = validate(name, ms[name])
            if reason:
                stopped = True
                break
            source = f"{archive}/{name}"
            if exactly_once and (not recs or source in committed):
                continue
            committed.add(source)
            table.extend(as_row(source, r) for r in recs)
        if not stopped:
            done.add(path)
    return table


def folder_stream(files, exactly_once=True):
    """Files (id, time, name, content) drop by drop, one run after each: the table's
    rows, the tries (run, batch, status, committed, failed at) and what became of
    each member (run, batch, source, status, rows)."""
    folder, batches, committed = {}, [], set()
    table, runs, outcomes, waiting = [], [], [], False

    def attempt(run, number):
        new = 0
        for name in sorted(batches[number], key=lambda s: s.encode("utf-8")):
            ms = members(folder[name])
            if ms is None:
                return new, name
            for member in sorted(ms, key=lambda s: s.encode("utf-8")):
                source = f"{name}/{member}"
                reason, recs = validate(member, ms[member])
                if reason:
                    return new, source
                if recs:
                    again = exactly_once and source in committed
                    outcomes.append((run, number, source, "skipped" if again else "appended", 0 if again else len(recs)))
                    new += not again
                    table.extend([] if again else [as_row(source, r) for r in recs])
                    committed.add(source)
        return new, None

    for run, time in enumerate(sorted({f[1] for f in files}), 1):
        folder.update({f[2]: f[3] for f in sorted(files, key=lambda f: f[0]) if f[1] == time})
        todo = [len(batches) - 1] if waiting else []
        tried = 0
        while True:
            if not todo:
                fresh = [n for n, c in folder.items() if is_archive(n, len(c)) and not any(n in b for b in batches)]
                if not fresh:
                    break
                batches.append(fresh)
                todo = [len(batches) - 1]
            number = todo.pop()
            new, failed_at = attempt(run, number)
            tried += 1
            waiting = failed_at is not None
            runs.append((run, number, "failed" if waiting else "ok", new, failed_at))
            if waiting:
                break
        if not tried:
            runs.append((run, None, "ok", 0, None))
    return table, runs, outcomes


def corrected(deliveries):
    """The exactly-once table with each source's newest good version."""
    committed = {row[3] for row in ingest(deliveries)}
    newest = {}
    first = {}
    for path, time, length, content in sorted((d for d in deliveries if is_archive(d[0], d[2])), key=lambda d: d[1]):
        for name, data in (members(content) or {}).items():
            source = f"{path.rsplit('/', 1)[-1]}/{name}"
            reason, recs = validate(name, data)
            if source in committed and not reason and (source not in newest or time > first[source]):
                newest[source], first[source] = recs, time
    return [as_row(source, r) for source, recs in newest.items() for r in recs]


def replay_calls(requests, rows, mode="versioned"):
    """Call-by-call replay; returns {request_id: (status, n_rows, version)}
    and the final rows per target."""
    by_call = {}
    for r in rows:
        by_call.setdefault(r["request_id"], []).append(r)
    marks, commits, out, final = {}, {}, {}, []
    for q in sorted(requests, key=lambda q: q["request_id"]):
        t, app, v = q["target"], q["app_id"], q["txn_version"]
        body = by_call.get(q["request_id"], [])
        if mode == "plain":
            app = v = None
        if (app is None) != (v is None):
            status = "rejected"
        elif app is not None and (t, app) in marks and v <= marks[(t, app)]:
            status = "skipped"
        elif not body:
            status = "empty"
        else:
            status = "appended"
            if app is not None:
                marks[(t, app)] = v
            commits[t] = commits.get(t, 0) + 1
            final.extend((t, b["order_id"], b["customer"], b["amount"]) for b in body)
        out[q["request_id"]] = (status, len(body) if status == "appended" else 0, commits.get(t, 0) - 1)
    return out, final
