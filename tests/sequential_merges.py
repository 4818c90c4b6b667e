"""A plain-Python, day-by-day statement of the three warehouse merges.

It walks the days one at a time and updates in-memory tables exactly as the
merge rules read, so the set-based Spark merges can be checked against it.
Input rows are dicts as the cleaning jobs produce them.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

OPEN = dt.date(9999, 12, 31)
TRACKED = ("view_count", "subscriber_count", "video_count")
PLACEMENT = ("video_id", "category_id", "date_id", "channel_id")


def _differs(a, b) -> bool:
    return any(a[c] is not None and b[c] is not None and a[c] != b[c] for c in TRACKED)


def _nulls_last(v):
    return (v is None, v if v is not None else 0)


def simulate(videos: list[dict], channels: list[dict]):
    days = sorted({v["load_date"] for v in videos} | {c["start_date"] for c in channels})
    dim_channel: list[dict] = []
    open_by_channel: dict[str, dict] = {}
    known_channel: set[str] = set()
    minutes: dict[tuple, int] = {}
    minute_rows: list[dict] = []
    fact: list[dict] = []
    current_by_slot: dict[tuple, list[dict]] = defaultdict(list)
    changes = []
    actions = []
    displacements = []
    v_by_day = defaultdict(list)
    for v in videos:
        v_by_day[v["load_date"]].append(v)
    c_by_day = defaultdict(list)
    for c in channels:
        c_by_day[c["start_date"]].append(c)

    for d in days:
        ch_ins = ch_exp = min_ins = f_ins = f_exp = 0
        # channel history
        latest: dict[str, list[dict]] = defaultdict(list)
        for c in c_by_day[d]:
            latest[c["channel_id"]].append(c)
        for cid, rows in latest.items():
            top = max(r["extracted_at"] for r in rows)
            picked = {tuple(sorted((k, v) for k, v in r.items())) for r in rows if r["extracted_at"] == top}
            assert len(picked) == 1, f"conflict {cid} {d}"
            s = dict(next(iter(picked)))
            s.pop("extracted_at")
            if cid not in known_channel:
                insert = True
                actions.append((d, cid, 2))
            else:
                o = open_by_channel[cid]
                insert = _differs(o, s)
                actions.append((d, cid, 1 if insert else 0))
                if insert:
                    o["end_date"], o["is_current"] = d, 0
                    ch_exp += 1
            if insert:
                row = dict(s, start_date=d, end_date=OPEN, is_current=1)
                dim_channel.append(row)
                open_by_channel[cid] = row
                known_channel.add(cid)
                ch_ins += 1
        # staged videos: each region's last run of the day, identical rows once
        rows = v_by_day[d]
        last_run: dict[str, str] = {}
        for v in rows:
            last_run[v["region_code"]] = max(last_run.get(v["region_code"], ""), v["run_label"])
        staged = {tuple(sorted(v.items())) for v in rows if v["run_label"] == last_run[v["region_code"]]}
        staged = [dict(t) for t in staged]
        # publish minutes
        keys = {(v["date_published"], v["publish_time_hours"], v["publish_time_minutes"]) for v in staged}
        new = sorted((k for k in keys if k not in minutes), key=lambda k: tuple(_nulls_last(x) for x in k))
        for k in new:
            minutes[k] = len(minutes) + 1
            dp = k[0]
            minute_rows.append(
                dict(
                    date_id=minutes[k], date_published=dp,
                    year=dp.year if dp else None, month=dp.month if dp else None,
                    week=dp.isocalendar()[1] if dp else None, day=dp.day if dp else None,
                    hours=k[1], minutes=k[2],
                )
            )
            min_ins += 1
        # chart fact: one row per slot and day (least by video, category, minute and channel, largest counters)
        by_slot: dict[tuple, list[dict]] = defaultdict(list)
        for v in staged:
            p = dict(
                published=(v["date_published"], v["publish_time_hours"], v["publish_time_minutes"]),
                video_id=v["video_id"], category_id=v["category_id"],
                date_id=minutes[(v["date_published"], v["publish_time_hours"], v["publish_time_minutes"])],
                channel_id=v["channel_id"], region_code=v["region_code"], rank=v["rank"],
                view_count=v["view_count"], like_count=v["like_count"], comment_count=v["comment_count"],
            )
            by_slot[(v["region_code"], v["rank"])].append(p)
        for slot, ps in by_slot.items():
            ps.sort(key=lambda p: tuple(_nulls_last(x) for x in (p["video_id"], p["category_id"], *p["published"], p["channel_id"]))
                    + tuple((p[c] is None, -(p[c] or 0)) for c in ("view_count", "like_count", "comment_count")))
            p = {k: x for k, x in ps[0].items() if k != "published"}
            cur = current_by_slot[slot]
            if any(all(f[c] == p[c] for c in PLACEMENT) for f in cur):
                continue
            for f in cur:
                f["is_current"] = 0
                f_exp += 1
                displacements.append(
                    (d, f["region_code"], f["rank"], f["video_id"], f["category_id"], p["video_id"], p["category_id"])
                )
            row = dict(p, is_current=1)
            fact.append(row)
            current_by_slot[slot] = [row]
            f_ins += 1
        changes.append((d, ch_ins, ch_exp, min_ins, f_ins, f_exp))
    simulate.actions = actions
    simulate.displacements = displacements
    return dim_channel, minute_rows, fact, changes
