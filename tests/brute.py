"""Straightforward single-process versions of the jobs, for checking results.

They read the parquet tables with PyArrow and compute each answer row by row
in plain Python, written from the job descriptions rather than from the
Spark code, so the two can disagree when one of them is wrong.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import struct
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def f32(x):
    with np.errstate(over="ignore", under="ignore"):
        return float(np.float32(x))


def pz(x):
    """-0.0 as 0.0."""
    return 0.0 if x is not None and x == 0 else x


def window_start(ts, seconds):
    micros = (ts - EPOCH) // dt.timedelta(microseconds=1)
    start = micros - micros % (seconds * 1_000_000)
    return EPOCH + dt.timedelta(microseconds=start)


# ---------------------------------------------------------------- words

def log_records(data_dir):
    seen = {}
    for r in rows(data_dir, "line_records"):
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return list(seen.values())


def decode(b):
    return None if b is None else bytes(b).decode("utf-8", "replace")


def words_of(line, fold=True):
    if line is None:
        return []
    ws = line.split(" ")
    return [w.lower() for w in ws] if fold else ws


def log_word_count(data_dir):
    c = Counter()
    for r in log_records(data_dir):
        c.update(words_of(decode(r["value"])))
    return c


def log_word_count_by(data_dir, field):
    c = Counter()
    for r in log_records(data_dir):
        key = decode(r["key"]) if field == "key" else r[field]
        for w in words_of(decode(r["value"])):
            c[(key, w)] += 1
    return c


def interval_word_counts(data_dir, seconds=600):
    c = Counter()
    for r in log_records(data_dir):
        ws = window_start(r["timestamp"], seconds)
        for w in words_of(decode(r["value"])):
            c[(ws, w)] += 1
    return c


def top_words(data_dir, seconds=600, k=10):
    per = defaultdict(list)
    for (ws, w), n in interval_word_counts(data_dir, seconds).items():
        per[ws].append((w, n))
    out = set()
    for ws, items in per.items():
        items.sort(key=lambda t: (-t[1], t[0]))
        for rank, (w, n) in enumerate(items[:k], 1):
            out.add((ws, rank, w, n))
    return out


def rising_words(data_dir, k=10):
    counts, out = interval_word_counts(data_dir, 3600), set()
    rises = defaultdict(list)
    for (ws, w), n in counts.items():
        rise = n - counts.get((ws - dt.timedelta(hours=1), w), 0)
        if rise > 0:
            rises[ws].append((-rise, w, n))
    for ws, items in rises.items():
        out |= {(ws, rank, w, n, -less) for rank, (less, w, n) in enumerate(sorted(items)[:k], 1)}
    return out


def counters(words):
    total = p = s = r = p6 = p8 = p11 = 0
    for w in words:
        total += 1
        first = w[:1]
        p += first == "p"
        s += first == "s"
        r += first == "r"
        n = len(w)
        p6 += n == 6
        p8 += n == 8
        p11 += n == 11
    return (total, p, s, r, p6, p8, p11)


def log_word_counters(data_dir):
    ws = [w for r in log_records(data_dir) for w in words_of(decode(r["value"]))]
    return tuple(str(x) for x in counters(ws))


def interval_word_counters(data_dir, seconds=600):
    per = defaultdict(list)
    for r in log_records(data_dir):
        ws = window_start(r["timestamp"], seconds)
        per[ws].extend(words_of(decode(r["value"])))
    return {(ws, ws + dt.timedelta(seconds=seconds)) + counters(w) for ws, w in per.items() if w}


def socket_word_count(data_dir):
    c = Counter()
    for r in rows(data_dir, "socket_lines"):
        c.update(words_of(r["value"], fold=False))
    return c


def merge_sources(data_dir):
    out = Counter()
    for r in rows(data_dir, "socket_lines"):
        out[("socket:" + r["endpoint"], r["value"], r["timestamp"])] += 1
    for r in log_records(data_dir):
        out[("log:" + r["topic"], decode(r["value"]), r["timestamp"])] += 1
    return out


def decode_log_lines(data_dir):
    out = set()
    for r in log_records(data_dir):
        v = r["value"]
        if v is None:
            valid = None
        else:
            try:
                bytes(v).decode("utf-8")
                valid = True
            except UnicodeDecodeError:
                valid = False
        out.add((r["topic"], r["partition"], r["offset"], r["timestamp"], decode(v), valid))
    return out


def redelivered(data_dir):
    msgs = defaultdict(list)
    for r in rows(data_dir, "vector_messages"):
        msgs[r["msg_id"]].append(r["published_at"])
    recs = defaultdict(list)
    for r in rows(data_dir, "line_records"):
        recs[(r["topic"], r["partition"], r["offset"])].append(r["timestamp"])
    out = set()
    for k, v in msgs.items():
        if len(v) > 1:
            out.add(("message", str(k), len(v), min(v)))
    for (t, p, o), v in recs.items():
        if len(v) > 1:
            out.add(("record", f"{t}/{p}/{o}", len(v), min(v)))
    return out


# ---------------------------------------------------------------- numbers

BLANKS = " \t\n\x0b\x0c\r"
DIGITS = "0123456789"


def numeric_prefix(s):
    if s is None:
        return None
    i = 0
    while i < len(s) and s[i] in BLANKS:
        i += 1
    j = i
    if j < len(s) and s[j] in "+-":
        j += 1
    d = j
    while j < len(s) and s[j] in DIGITS:
        j += 1
    if j > d:
        if j + 1 < len(s) and s[j] == "." and s[j + 1] in DIGITS:
            j += 1
            while j < len(s) and s[j] in DIGITS:
                j += 1
    elif j + 1 < len(s) and s[j] == "." and s[j + 1] in DIGITS:
        j += 1
        while j < len(s) and s[j] in DIGITS:
            j += 1
    else:
        return None
    if j < len(s) and s[j] in "eE":
        k = j + 1
        if k < len(s) and s[k] in "+-":
            k += 1
        if k < len(s) and s[k] in DIGITS:
            while k < len(s) and s[k] in DIGITS:
                k += 1
            j = k
    return s[i:j]


def number(s):
    p = numeric_prefix(s)
    return 0.0 if p is None else f32(float(p))


def feed(data_dir):
    """Distinct (conn_id, seq) rows with their value."""
    seen = {}
    for r in rows(data_dir, "reading_feed"):
        seen.setdefault((r["conn_id"], r["seq"]), r)
    return [dict(r, value=number(r["raw"])) for r in seen.values()]


def ingest_numbers(data_dir):
    return {(r["conn_id"], r["seq"], pz(r["value"]), numeric_prefix(r["raw"]) is not None)
            for r in feed(data_dir)}


def reading_quality(data_dir):
    all_rows = Counter(r["conn_id"] for r in rows(data_dir, "reading_feed"))
    stats = defaultdict(lambda: [0, 0, 0, 0])
    for r in feed(data_dir):
        s = stats[r["conn_id"]]
        s[0] += 1
        if r["raw"] is None:
            s[3] += 1
        elif numeric_prefix(r["raw"]) is not None:
            s[1] += 1
        else:
            s[2] += 1
    return {(c, all_rows[c], *s) for c, s in stats.items()}


def by_conn(data_dir):
    per = defaultdict(list)
    for r in sorted(feed(data_dir), key=lambda r: r["seq"]):
        per[r["conn_id"]].append(r)
    return per


def extremes_by_connection(data_dir):
    return {(c, len(v), pz(min(x["value"] for x in v)), pz(max(x["value"] for x in v)))
            for c, v in by_conn(data_dir).items()}


def extremes_zero_seed(data_dir):
    return {(c, pz(min(0.0, *(x["value"] for x in v))), pz(max(0.0, *(x["value"] for x in v))))
            for c, v in by_conn(data_dir).items()}


def connection_check(data_dir):
    out = set()
    for c, v in by_conn(data_dir).items():
        lo, hi = min(x["value"] for x in v), max(x["value"] for x in v)
        out.add((c, lo == min(0.0, lo), hi == max(0.0, hi)))
    return out


def running(data_dir):
    out = set()
    for c, v in by_conn(data_dir).items():
        lo = hi = None
        for x in v:
            lo = x["value"] if lo is None else min(lo, x["value"])
            hi = x["value"] if hi is None else max(hi, x["value"])
            out.add((c, x["seq"], pz(x["value"]), pz(lo), pz(hi)))
    return out


def records(data_dir):
    out = set()
    for c, v in by_conn(data_dir).items():
        lo = hi = None
        for x in v:
            val = x["value"]
            is_min = lo is None or val <= lo
            is_max = hi is None or val >= hi
            if is_min or is_max:
                out.add((c, x["seq"], pz(val), is_min, is_max))
            lo = val if lo is None else min(lo, val)
            hi = val if hi is None else max(hi, val)
    return out


def settle(data_dir):
    out = set()
    for c, v in by_conn(data_dir).items():
        lo, hi = min(x["value"] for x in v), max(x["value"] for x in v)
        lo_at = min(x["seq"] for x in v if x["value"] == lo)
        hi_at = min(x["seq"] for x in v if x["value"] == hi)
        out.add((c, pz(lo), pz(hi), lo_at, hi_at, max(lo_at, hi_at)))
    return out


def interval_extremes(data_dir, seconds=3600):
    per = defaultdict(list)
    for r in feed(data_dir):
        per[(r["conn_id"], window_start(r["received_at"], seconds))].append(r["value"])
    return {(c, w, len(v), pz(min(v)), pz(max(v))) for (c, w), v in per.items()}


def pack_feed(data_dir, chunk=1000):
    out = {}
    for c, v in by_conn(data_dir).items():
        vals = [pz(x["value"]) for x in v]
        for i in range(0, len(vals), chunk):
            part = vals[i:i + chunk]
            out[(c, i // chunk)] = ([None if not math.isfinite(x) else x for x in part], len(part))
    return out


# ---------------------------------------------------------------- frames

def frame_error(r):
    c = r["content"]
    if c is None:
        return "null_content"
    if len(c) % 4:
        return "partial"
    if len(c) != 4 * r["frame_len"]:
        return "length_mismatch"
    return None


def frame_values(r):
    c = bytes(r["content"])
    return [struct.unpack("<f", c[i:i + 4])[0] for i in range(0, len(c), 4)]


def frames(data_dir):
    return rows(data_dir, "vector_frames")


def ingest_frames(data_dir):
    out = {}
    for r in frames(data_dir):
        e = frame_error(r)
        out[r["frame_id"]] = (e, None if e else frame_values(r))
    return out


def quarantine(data_dir):
    return {(r["frame_id"], r["client"], frame_error(r), None if r["content"] is None else len(r["content"]))
            for r in frames(data_dir) if frame_error(r)}


def truth(values):
    kept = [x for x in values if not math.isnan(x)]
    return (len(kept), pz(min(kept)) if kept else None, pz(max(kept)) if kept else None)


def shard_extremes(data_dir, shards=4):
    out = set()
    for r in frames(data_dir):
        if frame_error(r):
            continue
        vals = frame_values(r)
        for s in range(shards):
            n, lo, hi = truth([x for i, x in enumerate(vals) if i % shards == s])
            if n:
                out.add((r["frame_id"], s, n, lo, hi))
        out.add((r["frame_id"], None) + truth(vals))
    return out


def frames_by_client(data_dir):
    per = defaultdict(lambda: [0, 0, []])
    for r in frames(data_dir):
        s = per[r["client"]]
        if frame_error(r):
            s[1] += 1
        else:
            s[0] += 1
            s[2].extend(x for x in frame_values(r) if not math.isnan(x))
    return {(c, g, b, len(v), pz(min(v)) if v else None, pz(max(v)) if v else None)
            for c, (g, b, v) in per.items()}


def pack_frames(data_dir, chunk=256):
    out = {}
    for r in frames(data_dir):
        if frame_error(r):
            continue
        vals = frame_values(r)
        n_chunks = max(1, -(-len(vals) // chunk))
        for c in range(n_chunks):
            part = vals[c * chunk:(c + 1) * chunk]
            out[(r["frame_id"], c)] = ([x if math.isfinite(x) else None for x in part], len(part))
    return out


def frame_truths(data_dir):
    return {r["frame_id"]: truth(frame_values(r)) for r in frames(data_dir) if not frame_error(r)}


def finals(data_dir):
    per = defaultdict(list)
    for r in rows(data_dir, "worker_replies"):
        per[(r["frame_id"], r["worker"])].append(r)
    return {k: (len(v), max(v, key=lambda r: r["attempt"]), v) for k, v in per.items()}


def correct(reply, t):
    if t is None or reply is None:
        return False
    lo, hi = reply["min_value"], reply["max_value"]
    return lo is not None and hi is not None and t[1] is not None and lo == t[1] and hi == t[2]


def overdue(data_dir, hours):
    truths, by_frame = frame_truths(data_dir), defaultdict(dict)
    for r in rows(data_dir, "worker_replies"):
        by_frame[r["frame_id"]][r["worker"], r["attempt"]] = r
    out = set()
    for f in frames(data_dir):
        due = f["sent_at"] + dt.timedelta(hours=hours)
        in_time = [r for r in by_frame[f["frame_id"]].values() if f["sent_at"] <= r["replied_at"] <= due]
        if not any(correct(r, truths.get(f["frame_id"])) for r in in_time):
            out.add((f["frame_id"], f["client"], due.replace(tzinfo=None), len(in_time)))
    return out


def reply_check(data_dir):
    truths = frame_truths(data_dir)
    out = set()
    f = finals(data_dir)
    for (fid, worker), (n, last, _) in f.items():
        t = truths.get(fid)
        min_ok = t is not None and last["min_value"] is not None and t[1] is not None and last["min_value"] == t[1]
        max_ok = t is not None and last["max_value"] is not None and t[2] is not None and last["max_value"] == t[2]
        out.add((fid, worker, n, last["min_value"], last["max_value"], min_ok, max_ok))
    answered = {fid for fid, _ in f}
    for r in frames(data_dir):
        if r["frame_id"] not in answered:
            out.add((r["frame_id"], None, None, None, None, False, False))
    return out


def worker_accuracy(data_dir):
    truths = frame_truths(data_dir)
    per = defaultdict(lambda: [set(), 0, 0, 0])
    for (fid, worker), (n, last, allr) in finals(data_dir).items():
        s = per[worker]
        s[0].add(fid)
        s[1] += n
        s[2] += correct(last, truths.get(fid))
        first = [r for r in allr if r["attempt"] == 1]
        s[3] += bool(first) and correct(first[0], truths.get(fid))
    return {(w, len(s[0]), s[1], s[2], s[3]) for w, s in per.items()}


def resend(data_dir):
    truths = frame_truths(data_dir)
    f = finals(data_dir)
    replies = Counter(r["frame_id"] for r in rows(data_dir, "worker_replies"))
    ok = defaultdict(bool)
    for (fid, _), (_, last, _) in f.items():
        ok[fid] |= correct(last, truths.get(fid))
    out = set()
    for r in frames(data_dir):
        fid = r["frame_id"]
        if frame_error(r):
            reason = "bad_frame"
        elif replies[fid] == 0:
            reason = "no_reply"
        elif not ok[fid]:
            reason = "wrong"
        else:
            continue
        out.add((fid, r["client"], replies[fid], reason))
    return out


def frame_service(data_dir):
    good = [r for r in frames(data_dir) if not frame_error(r)]
    good.sort(key=lambda r: (r["sent_at"], r["frame_id"]))
    lo = hi = None
    out = set()
    for r in good:
        n, a, b = truth(frame_values(r))
        if a is not None:
            lo = a if lo is None else min(lo, a)
            hi = b if hi is None else max(hi, b)
        out.add((r["frame_id"], n, a, b, pz(lo), pz(hi)))
    return out


# ---------------------------------------------------------------- JSON

class Pairs(list):
    pass


def reject(name):
    raise ValueError(name)


DECODER = json.JSONDecoder(object_pairs_hook=Pairs, parse_constant=reject)


def first_value(text):
    """The first JSON value of ``text`` (leading blanks skipped), or raise."""
    i = len(text) - len(text.lstrip(" \t\n\r"))
    return DECODER.raw_decode(text, i)[0]


def jtype(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, Pairs):
        return "object"
    if isinstance(v, list):
        return "array"
    if isinstance(v, str):
        return "string"
    return "number"


def lookup(pairs, name):
    for k, v in pairs:
        if k.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")) == name:
            return True, v
    return False, None


def message_check(body):
    """(error, tamanho, vector, raw array) of one message body."""
    text = body[1:] if body.startswith("﻿") else body
    try:
        doc = first_value(text)
    except (ValueError, RecursionError):
        return "malformed", None, None, None
    if not isinstance(doc, Pairs):
        return "malformed", None, None, None
    has_v, vetor = lookup(doc, "vetor")
    has_t, tam = lookup(doc, "tamanho")
    if not has_v or jtype(vetor) != "array" or not has_t or jtype(tam) != "number":
        return "missing_field", None, None, None
    t = math.trunc(float(tam)) if math.isfinite(float(tam)) else (math.inf if float(tam) > 0 else -math.inf)
    if t < 0 or t > len(vetor):
        return "bad_length", None, None, None
    vec = [f32(float(x)) if jtype(x) == "number" else None for x in vetor[:t]]
    return None, int(t), vec, vetor


def messages(data_dir):
    seen = {}
    for r in rows(data_dir, "vector_messages"):
        seen.setdefault(r["msg_id"], r)
    return list(seen.values())


def validate(data_dir):
    return {(m["msg_id"], m["exchange"], m["routing_key"], message_check(m["body"])[0])
            for m in messages(data_dir)}


def unpack(data_dir):
    out = {}
    for m in messages(data_dir):
        e, t, vec, _ = message_check(m["body"])
        if e is None:
            out[m["msg_id"]] = (t, vec)
    return out


def extremes_by_key(data_dir):
    per = defaultdict(lambda: [0, []])
    for m in messages(data_dir):
        e, t, vec, _ = message_check(m["body"])
        if e is None:
            s = per[(m["exchange"], m["routing_key"])]
            s[0] += 1
            s[1].extend(x for x in vec if x is not None and not math.isnan(x))
    return {(ex, rk, n, len(v), pz(min(v)) if v else None, pz(max(v)) if v else None)
            for (ex, rk), (n, v) in per.items()}


def route(data_dir):
    binds = {(b["queue"], b["exchange"], b["binding_key"]) for b in rows(data_dir, "queue_bindings")}
    out = set()
    for m in messages(data_dir):
        for q, ex, key in binds:
            if ex == m["exchange"] and key == m["routing_key"]:
                out.add((q, m["msg_id"], m["exchange"], m["routing_key"], m["published_at"], m["body"]))
    return out


def queue_depths(data_dir):
    queues = {b["queue"] for b in rows(data_dir, "queue_bindings")}
    per = defaultdict(set)
    for q, mid, *_ in route(data_dir):
        per[q].add(mid)
    return {(q, len(per[q]), min(per[q]) if per[q] else None, max(per[q]) if per[q] else None)
            for q in queues}


def first_messages(data_dir):
    best = {}
    for q, mid, _, _, pub, _ in route(data_dir):
        if q not in best or mid < best[q][0]:
            best[q] = (mid, pub)
    return {(q, mid, pub) for q, (mid, pub) in best.items()}


def flatten(data_dir):
    out = set()
    for m in messages(data_dir):
        body = m["body"]
        text = body[1:] if body.startswith("﻿") else body
        try:
            doc = first_value(text)
        except (ValueError, RecursionError):
            continue
        if not isinstance(doc, Pairs):
            continue
        has, arr = lookup(doc, "vetor")
        if not has or jtype(arr) != "array":
            continue
        for i, x in enumerate(arr):
            t = jtype(x)
            out.add((m["msg_id"], len(arr), i, t, float(x) if t == "number" else None))
    return out


def to_plain(v):
    """A parsed value with objects as dicts (first of repeated keys kept)."""
    if isinstance(v, Pairs):
        d = {}
        for k, x in v:
            d.setdefault(k, to_plain(x))
        return d
    if isinstance(v, list):
        return [to_plain(x) for x in v]
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        return float(v)
    return v


def patch_arrays(data_dir, index=2, value=0):
    out = {}
    for m in messages(data_dir):
        e, _, _, arr = message_check(m["body"])
        if e is not None:
            continue
        text = m["body"][1:] if m["body"].startswith("﻿") else m["body"]
        doc = first_value(text)
        plain = {}
        replaced = False
        new = list(arr)
        if index >= 0:
            new.insert(min(index, len(new)), value)
        for k, v in doc:
            low = k.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
            if low == "vetor" and not replaced:
                plain.setdefault(k, to_plain(new))
                replaced = True
            else:
                plain.setdefault(k, to_plain(v))
        out[m["msg_id"]] = plain
    return out


def consume(data_dir, exchange="amq.direct", key="vetor"):
    out = set()
    for m in messages(data_dir):
        if m["exchange"] != exchange or m["routing_key"] != key:
            continue
        e, _, vec, _ = message_check(m["body"])
        kept = [x for x in (vec or []) if x is not None and not math.isnan(x)]
        lo, hi = (pz(min(kept)), pz(max(kept))) if kept else (None, None)
        line = None if lo is None else "Menor %f\tMaior %f" % (lo, hi)
        out.add((m["msg_id"], e, lo, hi, line))
    return out


def records_json(data_dir):
    return rows(data_dir, "json_records")


def compact(text):
    if text is None:
        return None
    out = []
    i, n = 0, len(text)
    while i < n:
        c = text[i]
        if c == '"':
            j = i + 1
            while j < n and text[j] != '"':
                j += 2 if text[j] == "\\" else 1
            j = min(j + 1, n)
            out.append(text[i:j])
            i = j
        elif c in " \t\r\n":
            i += 1
        elif text.startswith("//", i):
            j = text.find("\n", i)
            i = n if j < 0 else j + 1
        elif text.startswith("/*", i):
            j = text.find("*/", i + 2)
            i = n if j < 0 else j + 2
        else:
            out.append(c)
            i += 1
    return "".join(out)


def compact_messages(data_dir):
    out = set()
    for r in records_json(data_dir):
        b = r["body"]
        c = compact(b)
        saved = 0 if b is None else len(b.encode("utf-8")) - len(c.encode("utf-8"))
        out.add((r["rec_id"], c, saved))
    return out


def parse_doc(body):
    if body is None:
        return None, False
    try:
        return first_value(body), True
    except (ValueError, RecursionError):
        return None, False


def extract(data_dir):
    out = set()
    for r in records_json(data_dir):
        doc, ok = parse_doc(r["body"])
        if not ok or not isinstance(doc, Pairs):
            out.add((r["rec_id"], False, None, None, None, None, None))
            continue

        def field(name):
            return lookup(doc, name)[1] if lookup(doc, name)[0] else None

        def typed(v, kind):
            t = jtype(v)
            if kind == "string":
                return v if t == "string" else None
            if kind == "bool":
                return v if t == "boolean" else None
            if t != "number":
                return None
            if kind == "double":
                return float(v)
            if isinstance(v, int):
                return v if -2 ** 63 <= v < 2 ** 63 else None
            if math.isfinite(v) and v == int(v) and -2 ** 63 <= int(v) < 2 ** 63:
                return int(v)
            return None

        out.add((r["rec_id"], True, typed(field("host"), "string"), typed(field("status"), "string"),
                 typed(field("retries"), "long"), typed(field("ratio"), "double"),
                 typed(field("ok"), "bool")))
    return out


def profile(data_dir, by_source=False):
    c = Counter()
    for r in records_json(data_dir):
        doc, ok = parse_doc(r["body"])
        src = (r["source"],) if by_source else ()
        if not ok or not isinstance(doc, Pairs):
            if by_source:
                c[src + (None, "invalid")] += 1
            continue
        for key, t in {(k, jtype(v)) for k, v in doc}:
            c[src + (key, t)] += 1
    return c


def patch_objects(data_dir):
    low = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    out = {}
    for r in records_json(data_dir):
        doc, ok = parse_doc(r["body"])
        if not ok or not isinstance(doc, Pairs):
            out[r["rec_id"]] = None
            continue
        d = {}
        for k, v in doc:
            lk = k.translate(low)
            if lk in ("note", "patched"):
                continue
            d.setdefault(k, "checked" if lk == "status" else to_plain(v))
        d["patched"] = True
        out[r["rec_id"]] = d
    return out


def same(a, b):
    ta, tb = jtype(a), jtype(b)
    if ta != tb:
        return False
    if ta == "number":
        x, y = float(a), float(b)
        return abs(x - y) <= 2.220446049250313e-16 * max(abs(x), abs(y))
    if ta == "array":
        return len(a) == len(b) and all(same(x, y) for x, y in zip(a, b))
    if ta == "object":
        da, db = {}, {}
        for k, v in a:
            da.setdefault(k, v)
        for k, v in b:
            db.setdefault(k, v)
        return da.keys() == db.keys() and all(same(da[k], db[k]) for k in da)
    return a == b


def diff(data_dir):
    left = {r["rec_id"]: r for r in records_json(data_dir)}
    right = {r["rec_id"]: r for r in rows(data_dir, "json_replicas")}
    out = {}
    for rid in left.keys() | right.keys():
        if rid not in right:
            out[rid] = "left_only"
        elif rid not in left:
            out[rid] = "right_only"
        else:
            a, oka = parse_doc(left[rid]["body"])
            b, okb = parse_doc(right[rid]["body"])
            out[rid] = "same" if oka and okb and same(a, b) else "different"
    return out


def diff_summary(data_dir):
    src = {r["rec_id"]: r["source"] for r in records_json(data_dir)}
    return Counter((src.get(rid), status) for rid, status in diff(data_dir).items())


def message_shards(data_dir, shards=4):
    out = set()
    for mid, (_, vec) in unpack(data_dir).items():
        kept = [(i, x) for i, x in enumerate(vec) if x is not None and not math.isnan(x)]
        if not vec:
            continue
        for s in range(shards):
            xs = [x for i, x in kept if i % shards == s]
            if any(i % shards == s for i in range(len(vec))):
                out.add((mid, s, len(xs), pz(min(xs)) if xs else None, pz(max(xs)) if xs else None))
        xs = [x for _, x in kept]
        out.add((mid, None, len(xs), pz(min(xs)) if xs else None, pz(max(xs)) if xs else None))
    return out


def socket_counters(data_dir):
    per = defaultdict(list)
    for r in rows(data_dir, "socket_lines"):
        ws = words_of(r["value"])
        per[r["endpoint"]].extend(ws)
        per[None].extend(ws)
    return {(k,) + counters(v) for k, v in per.items()}


def selected_words(data_dir, letters="psr", lengths=(6, 8, 11)):
    return {(t, w, n, w[:1] in tuple(letters), len(w) in lengths)
            for (t, w), n in log_word_count_by(data_dir, "topic").items()
            if w[:1] in tuple(letters) or len(w) in lengths}


def speedup(data_dir):
    truths, replies = frame_truths(data_dir), defaultdict(list)
    for r in rows(data_dir, "worker_replies"):
        replies[r["frame_id"]].append(r)
    per = defaultdict(list)
    for f in frames(data_dir):
        got = replies[f["frame_id"]]
        right = [r["replied_at"] for r in got if correct(r, truths.get(f["frame_id"]))]
        per[len({r["worker"] for r in got})].append((min(right) - f["sent_at"]).total_seconds() if right else None)
    solved = {k: [s for s in v if s is not None] for k, v in per.items()}
    return {k: (len(v), len(solved[k]), sum(solved[k]) / len(solved[k]) if solved[k] else None)
            for k, v in per.items()}


def binding_extremes(data_dir, exchange="amq.direct", key="vetor"):
    return {(n, lo, hi) for ex, rk, n, _, lo, hi in extremes_by_key(data_dir) if (ex, rk) == (exchange, key)}


def received_frames(data_dir):
    out = set()
    for f in frames(data_dir):
        if not frame_error(f):
            values = frame_values(f)
            kept = [x for x in values if math.isfinite(x)]
            out.add((f["frame_id"], len(values), pz(min(kept)) if kept else None, pz(max(kept)) if kept else None))
    return out
