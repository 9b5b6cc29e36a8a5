"""Jobs over the events table agree with brute-force versions."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

import brute
from conftest import data_dir
from tributary.operators import behaviour, quality
from tributary.plans import history, logs, tables
from tributary.sources import tables as sources

FOLDERS = ["sf0.01", "odd"]
UTC = dt.timezone.utc


def utc(ts):
    return ts.astimezone(UTC) if ts.tzinfo else ts.replace(tzinfo=UTC)


def naive(ts):
    return None if ts is None else utc(ts).replace(tzinfo=None)


def sort_key(r):
    return (r["event_time"], r["ingested_at"], r["event_id"], (r["page"] is not None, r["page"] or ""))


def transitions(rows):
    moves = Counter()
    for _, rs in brute.group(rows, lambda r: r["user"]).items():
        rs.sort(key=sort_key)
        for a, b in zip(rs, rs[1:]):
            if a["page"] is not None and b["page"] is not None:
                moves[(a["page"], b["page"])] += 1
    return moves


@pytest.mark.parametrize("folder", FOLDERS)
def test_page_paths(spark, folder):
    root = data_dir(folder)
    moves = transitions(brute.load(root, "click_history"))
    got = {(r.from_page, r.to_page): r.moves for r in history.page_transitions(spark, root).collect()}
    assert got == dict(moves)
    model = {r.from_page: r for r in history.next_page_model(spark, root).collect()}
    out = defaultdict(dict)
    for (a, b), n in moves.items():
        out[a][b] = n
    assert set(model) == set(out)
    for a, targets in out.items():
        best = min(targets.items(), key=lambda kv: (-kv[1], kv[0].encode()))
        assert model[a].next_page == best[0]
        assert model[a].support == sum(targets.values())
        assert abs(model[a].probability - best[1] / sum(targets.values())) < 1e-12


def test_page_rank(spark, sf0001):
    import numpy as np
    moves = transitions(brute.load(sf0001, "click_history"))
    pages = sorted({p for ab in moves for p in ab})
    index = {p: i for i, p in enumerate(pages)}
    n = len(pages)
    out = defaultdict(int)
    for (a, _), m in moves.items():
        out[a] += m
    rank = np.full(n, 1.0 / n)
    for _ in range(1000):
        new = np.full(n, 0.15 / n)
        dangling = sum(rank[index[p]] for p in pages if out[p] == 0)
        new += 0.85 * dangling / n
        for (a, b), m in moves.items():
            new[index[b]] += 0.85 * rank[index[a]] * m / out[a]
        done = np.abs(new - rank).sum() < 1e-12
        rank = new
        if done:
            break
    got = {r.page: r.rank for r in history.page_rank(spark, sf0001).collect()}
    assert set(got) == set(pages)
    assert abs(sum(got.values()) - 1.0) < 1e-6
    for p in pages:
        assert abs(got[p] - rank[index[p]]) < 1e-7


@pytest.mark.parametrize("folder", FOLDERS)
def test_sessions(spark, folder):
    root = data_dir(folder)
    rows = brute.load(root, "click_history")
    want = {}
    for user, rs in brute.group(rows, lambda r: r["user"]).items():
        rs.sort(key=lambda r: r["event_time"])
        session = []
        for r in rs:
            if session and r["event_time"] - session[-1]["event_time"] > dt.timedelta(minutes=30):
                want[(user, naive(session[0]["event_time"]))] = session
                session = []
            session.append(r)
        want[(user, naive(session[0]["event_time"]))] = session
    got = {(r.user, naive(r.session_start)): r for r in history.sessionize_users(spark, root).collect()}
    assert set(got) == set(want)
    for k, s in want.items():
        r = got[k]
        assert naive(r.session_end) == naive(max(x["event_time"] for x in s))
        assert r.events == len(s)
        assert r.clicks == sum(1 for x in s if x["action"] == "click")
        assert r.pages == len({x["page"] for x in s if x["page"] is not None})


@pytest.mark.parametrize("folder", FOLDERS)
def test_funnel_cohorts_rates(spark, folder):
    root = data_dir(folder)
    rows = brute.load(root, "click_history")
    by_day = brute.group(rows, lambda r: utc(r["event_time"]).date())
    want = {}
    for day, rs in by_day.items():
        viewed = clicked = submitted = 0
        for _, urs in brute.group(rs, lambda r: r["user"]).items():
            views = [r["event_time"] for r in urs if r["action"] == "view"]
            if not views:
                continue
            viewed += 1
            clicks = [r["event_time"] for r in urs if r["action"] == "click" and r["event_time"] > min(views)]
            if clicks:
                clicked += 1
                if any(r["action"] == "submit" and r["event_time"] > min(clicks) for r in urs):
                    submitted += 1
        want[day] = (viewed, clicked, submitted)
    got = {r.day: (r.viewed, r.clicked, r.submitted) for r in history.action_funnel(spark, root).collect()}
    assert got == want

    first = {}
    active = set()
    for r in rows:
        d = utc(r["event_time"]).date()
        first[r["user"]] = min(first.get(r["user"], d), d)
        active.add((r["user"], d))
    cohorts = Counter((first[u], (d - first[u]).days) for u, d in active)
    got = {(r.cohort_day, r.day_offset): r.users for r in history.cohort_retention(spark, root).collect()}
    assert got == dict(cohorts)

    per_minute = Counter((r["user"], utc(r["event_time"]).replace(second=0, microsecond=0)) for r in rows)
    threshold = 3
    want = {}
    for (user, minute), n in per_minute.items():
        peak, at, busy = want.get(user, (0, None, 0))
        if n > peak or (n == peak and minute < at):
            peak, at = n, minute
        want[user] = (peak, at, busy + (n > threshold))
    want = {u: (naive(at), p, b) for u, (p, at, b) in want.items() if p > threshold}
    got = {r.user: (naive(r.peak_minute), r.peak_events, r.busy_minutes)
           for r in behaviour.high_rate_users(sources.click_history(spark, root), threshold).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_lateness(spark, folder):
    root = data_dir(folder)
    rows = brute.load(root, "click_history")
    batches = sorted({r["ingested_at"] for r in rows})
    newest = {}
    running = None
    for b in batches:
        newest[b] = running
        m = max(r["event_time"] for r in rows if r["ingested_at"] == b)
        running = m if running is None else max(running, m)
    want = {}
    for r in rows:
        day = utc(r["ingested_at"]).date()
        n, late, behind = want.get(day, (0, 0, None))
        mark = newest[r["ingested_at"]]
        if mark is not None and r["event_time"] < mark - dt.timedelta(seconds=5):
            gap = (mark - dt.timedelta(seconds=5) - r["event_time"]).total_seconds()
            late += 1
            behind = gap if behind is None else max(behind, gap)
        want[day] = (n + 1, late, behind)
    got = {r.day: (r.rows, r.late_rows, r.max_behind_seconds) for r in history.late_event_report(spark, root).collect()}
    assert set(got) == set(want)
    for d, (n, late, behind) in want.items():
        assert got[d][:2] == (n, late)
        assert (got[d][2] is None) == (behind is None)
        if behind is not None:
            assert abs(got[d][2] - behind) < 1e-6


@pytest.mark.parametrize("folder", FOLDERS)
def test_keyed_choices(spark, folder):
    root = data_dir(folder)
    rows = brute.load(root, "click_history")

    def order(r):
        return tuple((r[c] is not None, r[c].encode() if isinstance(r[c], str) else r[c] or 0)
                     for c in ("ingested_at", "user", "action", "event_time", "company", "page"))
    firsts, lasts = {}, {}
    for r in rows:
        e = r["event_id"]
        if e not in firsts or order(r) < order(firsts[e]):
            firsts[e] = r
        if e not in lasts or order(r) > order(lasts[e]):
            lasts[e] = r

    def as_tuple(r):
        return (r["event_id"], r["user"], r["action"], naive(r["event_time"]), r["company"], r["page"],
                naive(r["ingested_at"]))

    def spark_tuple(r):
        return (r.event_id, r.user, r.action, naive(r.event_time), r.company, r.page, naive(r.ingested_at))
    assert sorted(spark_tuple(r) for r in history.dedup_events(spark, root).collect()) == \
        sorted(as_tuple(r) for r in firsts.values())
    assert sorted(spark_tuple(r) for r in tables.merge_events_by_id(spark, root).collect()) == \
        sorted(as_tuple(r) for r in lasts.values())

    profile = {}
    for r in rows:
        p = profile.setdefault(r["user"], {"first": r["event_time"], "last": r["event_time"], "events": 0,
                                           "clicks": 0, "key": None})
        p["first"] = min(p["first"], r["event_time"])
        p["last"] = max(p["last"], r["event_time"])
        p["events"] += 1
        p["clicks"] += r["action"] == "click"
        key = (r["ingested_at"], r["event_time"], r["company"].encode())
        if p["key"] is None or key > p["key"]:
            p["key"] = key
            p["company"] = r["company"]
    got = {r.user: r for r in tables.user_profile_upsert(spark, root).collect()}
    assert set(got) == set(profile)
    for u, p in profile.items():
        r = got[u]
        assert (naive(r.first_seen), naive(r.last_seen), r.events, r.clicks, r.last_company) == \
            (naive(p["first"]), naive(p["last"]), p["events"], p["clicks"], p["company"])


@pytest.mark.parametrize("folder", FOLDERS)
def test_partition_by_key(spark, folder):
    import zlib
    root = data_dir(folder)
    rows = brute.load(root, "click_history")
    got = logs.partition_by_key(spark, root).collect()
    assert len(got) == len(rows)
    seen = defaultdict(list)
    for r in got:
        assert r.partition == zlib.crc32(r.user.encode()) % 3
        seen[r.partition].append(r)
    for p, rs in seen.items():
        rs.sort(key=lambda r: r.position)
        assert [r.position for r in rs] == list(range(len(rs)))
        keys = [(naive(r.ingested_at), r.event_id) for r in rs]
        assert keys == sorted(keys)


@pytest.mark.parametrize("folder", FOLDERS)
def test_estimates(spark, folder):
    root = data_dir(folder)
    rows = brute.load(root, "click_history")
    users = defaultdict(set)
    for r in rows:
        users[utc(r["event_time"]).date()].add(r["user"])
    got = {r.day: r.users_estimate for r in history.approx_daily_users(spark, root).collect()}
    assert set(got) == set(users)
    for d, us in users.items():
        assert abs(got[d] - len(us)) <= 0.05 * len(us)
    clicks = Counter(r["page"] for r in rows if r["action"] == "click" and r["page"] is not None)
    n = sum(clicks.values())
    hh = {r.page: r.clicks_estimate for r in history.heavy_hitter_pages(spark, root).collect()}
    for page, c in clicks.items():
        if c >= 0.01 * n:
            assert page in hh
        if c < 0.005 * n:
            assert page not in hh
    for page, est in hh.items():
        assert abs(est - clicks[page]) <= 0.005 * n


def test_generate_events_is_a_function_of_seed(spark, sf0001):
    a = tables.generate_events(spark, sf0001, n=3000, seed=7)
    b = tables.generate_events(spark, sf0001, n=3000, seed=7).repartition(5)
    c = tables.generate_events(spark, sf0001, n=3000, seed=8)
    ra, rb, rc = (sorted(tuple(r) for r in df.collect()) for df in (a, b, c))
    assert ra == rb and ra != rc
    assert len({r[0] for r in ra}) == 3000
    assert [r[3] for r in sorted(ra, key=lambda r: r[3])] == [1772323200000 + 1000 * i for i in range(3000)]
    history_users = {r["user"] for r in brute.load(sf0001, "click_history")}
    assert {r[1] for r in ra} <= history_users
    actions = Counter(r[2] for r in ra)
    k = len({r["action"] for r in brute.load(sf0001, "click_history")})
    for count in actions.values():
        assert abs(count - 3000 / k) < 5 * (3000 * (1 / k) * (1 - 1 / k)) ** 0.5


def test_text_validation_rejects(spark, odd):
    classified = quality.classify_text_events(sources.click_events_text(spark, odd))
    rejects = quality.rejected_text_events(classified).collect()
    valid = quality.valid_text_events(classified).count()
    assert valid + len(rejects) == len(brute.load(odd, "click_events_text"))
    assert {r.reject_column for r in rejects} <= {"event_id", "user", "action", "timestamp"}


def test_segments_and_anomalies(spark, sf001):
    rows = brute.load(sf001, "click_history")
    users = {r["user"] for r in rows}
    seg = history.user_segments(spark, sf001).collect()
    assert {r.user for r in seg} == users and len(seg) == len(users)
    assert all(0 <= r.segment < 4 and r.distance >= 0 for r in seg)
    per_user = Counter(r["user"] for r in rows)
    assert all(r.events == per_user[r.user] for r in seg)
    again = {r.user: r.segment for r in history.user_segments(spark, sf001).collect()}
    assert again == {r.user: r.segment for r in seg}

    hours = Counter(utc(r["event_time"]).replace(minute=0, second=0, microsecond=0) for r in rows)
    flags = history.traffic_anomalies(spark, sf001).collect()
    assert {naive(r.hour): r.events for r in flags} == {naive(h): n for h, n in hours.items()}
    for r in flags:
        assert r.hour_of_day == naive(r.hour).hour
        assert r.is_anomaly == (abs(r.z_score) > 3.5)
