"""Plain-Python versions of the jobs, written directly from their rules.

They run row by row over small tables and serve only as an independent
statement of the expected results in tests.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pyarrow.parquet as pq

from trackreel.functions.similarity import partial_ratio, token_set_ratio

PLAIN = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")


def load(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def num(s):
    return float(s) if isinstance(s, str) and PLAIN.fullmatch(s) else None


def as_int(s):
    v = num(s)
    return None if v is None else int(v)


def clean(s):
    return None if s is None else s.strip().title()


def key(s):
    return re.sub(r"[^a-zA-Z0-9 ]", "", s).strip().lower()


def release_day(s):
    if s is None:
        return None
    if re.fullmatch(r"[0-9]{4}", s):
        y = int(s)
        return dt.date(y, 1, 1) if y > 0 else None
    m = re.fullmatch(r"([0-9]{4})-([0-9]{2})", s)
    if m:
        y, mo = int(m[1]), int(m[2])
        return dt.date(y, mo, 1) if y > 0 and 1 <= mo <= 12 else None
    m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2})", s)
    if m and int(m[1]) > 0:
        try:
            return dt.date(int(m[1]), int(m[2]), int(m[3]))
        except ValueError:
            return None
    return None


def release_year(s):
    d = release_day(s)
    return None if d is None else d.year


def round2(mean: Fraction) -> float:
    d = Decimal(mean.numerator) / Decimal(mean.denominator)
    return float(d.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def exact(x: float) -> Fraction:
    return Fraction(Decimal(repr(x)))


def first_per_key(rows, k):
    best = {}
    for r in rows:
        if r[k] not in best or r["src_line"] < best[r[k]]["src_line"]:
            best[r[k]] = r
    return list(best.values())


def clean_tracks(raw):
    out = {}
    for r in raw:
        if any(r[c] is None for c in ["track_name", "artist", "release_date", "duration_min"]):
            continue
        if not 1 <= r["duration_min"] <= 15:
            continue
        r = dict(r, track_name=clean(r["track_name"]), artist=clean(r["artist"]),
                 album=clean(r["album"]) if r["album"] is not None else "Nan")
        k = (r["track_name"], r["artist"])
        rank = (r["popularity"] is not None, r["popularity"] or 0, -r["src_line"])
        if k not in out or rank > out[k][0]:
            out[k] = (rank, r)
    return [r for _, r in out.values()]


def clean_titles(raw):
    out = []
    for r in first_per_key(raw, "tconst"):
        if r["titleType"].strip().lower() not in ("movie", "tvseries"):
            continue
        sy = num(r["startYear"])
        if sy is None or sy < 1990:
            continue
        out.append(dict(
            tconst=r["tconst"], titleType=r["titleType"].strip().lower(),
            primaryTitle=clean(r["primaryTitle"]), originalTitle=clean(r["originalTitle"]),
            isAdult=r["isAdult"], startYear=int(sy), endYear=as_int(r["endYear"]),
            runtimeMinutes=num(r["runtimeMinutes"]),
            genres=clean(r["genres"] if r["genres"] is not None else "Unknown"), src_line=r["src_line"],
        ))
    return out


def clean_ratings(raw):
    out = []
    for r in first_per_key(raw, "tconst"):
        if r["averageRating"] is None or r["numVotes"] is None:
            continue
        a, v = num(r["averageRating"]), num(r["numVotes"])
        if a is None or not 0 <= a <= 10 or v is None or v < 10:
            continue
        out.append(dict(tconst=r["tconst"], averageRating=a, numVotes=int(v), src_line=r["src_line"]))
    return out


def clean_people(raw):
    out = []
    for r in first_per_key(raw, "nconst"):
        prof = r["primaryProfession"]
        if prof is None or not {t.strip().lower() for t in prof.split(",")} & {"soundtrack", "music_artist", "producer"}:
            continue
        b, d = num(r["birthYear"]), num(r["deathYear"])
        if b is None and d is not None:
            continue
        if b is not None and b <= 1940:
            continue
        out.append(dict(
            nconst=r["nconst"], primaryName=clean(r["primaryName"]), birthYear=as_int(r["birthYear"]),
            deathYear=as_int(r["deathYear"]), primaryProfession=prof,
            knownForTitles=(r["knownForTitles"] or "").replace(" ", ""), src_line=r["src_line"],
        ))
    return out


def rated_titles(titles, ratings):
    rmap = {r["tconst"]: r for r in ratings}
    out = []
    for t in titles:
        if t["tconst"] in rmap:
            row = {k: v for k, v in t.items() if k != "src_line"}
            row.update(averageRating=rmap[t["tconst"]]["averageRating"], numVotes=rmap[t["tconst"]]["numVotes"])
            out.append(row)
    return out


def credits(people, rated):
    rmap = {r["tconst"]: r for r in rated}
    out = []
    for p in people:
        for pos, tok in enumerate(p["knownForTitles"].split(",")):
            if tok in rmap:
                row = dict(nconst=p["nconst"], primaryName=p["primaryName"], birthYear=p["birthYear"],
                           deathYear=p["deathYear"], primaryProfession=p["primaryProfession"],
                           person_line=p["src_line"], known_pos=pos)
                row.update(rmap[tok])
                out.append(row)
    return out


def _track_side(t):
    row = dict(t)
    row["track_line"] = row.pop("src_line")
    return row


def exact_join(tracks, creds):
    by_name = defaultdict(list)
    for c in creds:
        if c["primaryName"] is not None:
            by_name[c["primaryName"]].append(c)
    out = []
    for t in tracks:
        for c in by_name.get(t["artist"], []):
            out.append({**_track_side(t), **c})
    return out


def exact_order(r):
    p = r["popularity"]
    return (p is None, -(p or 0), r["track_line"], r["person_line"], r["known_pos"])


def candidates(tracks, creds):
    by_key = defaultdict(list)
    for c in creds:
        if c["primaryName"] is not None and key(c["primaryName"]) != "":
            by_key[key(c["primaryName"])].append(c)
    out = []
    for t in tracks:
        k = key(t["artist"])
        for c in by_key.get(k, []) if k else []:
            out.append({**_track_side(t), **c, "artist_key": k})
    return out


def _in_time(r):
    y = release_year(r["release_date"])
    return y is not None and r["startYear"] is not None and y <= r["startYear"]


def inclusion(cands):
    out = []
    for r in cands:
        titles = [r["primaryTitle"].lower(), (r["originalTitle"] or "Nan").lower()]
        texts = [r["track_name"].lower(), r["album"].lower()]
        if any(t in x for t in titles for x in texts) and _in_time(r):
            out.append(dict(r, match_type="inclusion", fuzzy_score=None))
    return out


def scores(r):
    tk, pk, ok = key(r["track_name"]), key(r["primaryTitle"]), key(r["originalTitle"] or "Nan")
    return (token_set_ratio(tk, pk), token_set_ratio(tk, ok), partial_ratio(tk, pk), partial_ratio(tk, ok))


def fuzzy(cands):
    out = []
    for r in cands:
        s = max(scores(r))
        if s >= 50 and _in_time(r):
            band = "high" if s >= 70 else "medium" if s >= 60 else "low"
            out.append(dict(r, match_type="fuzzy", fuzzy_score=s, confidence=band))
    return out


def fuzzy_only(fz, inc):
    seen = {(r["track_name"], r["artist"], r["primaryTitle"]) for r in inc}
    return [r for r in fz if (r["track_name"], r["artist"], r["primaryTitle"]) not in seen]


LINK = ["track_name", "primaryName", "tconst", "popularity", "averageRating", "numVotes", "fuzzy_score"]


def links(inc, fo):
    req = ["release_date", "startYear", "track_name", "primaryName", "tconst", "averageRating", "numVotes"]
    return {tuple(r[c] for c in LINK) for r in inc + fo if all(r[c] is not None for c in req)}


def warehouse(ex, link_rows, track_lookup="name_artist"):
    ex = sorted(ex, key=exact_order)
    # dim_artist
    combos = {}
    for r in ex:
        combos.setdefault((r["primaryName"], r["birthYear"], r["deathYear"]), exact_order(r))
    best = {}
    for (name, b, d), first in combos.items():
        rank = (b is None, -(b or 0), first)
        if name not in best or rank < best[name][0]:
            best[name] = (rank, b, d)
    artists = {name: (i + 1, v[1], v[2]) for i, (name, v) in enumerate(sorted(best.items()))}
    # dim_track
    tracks, seen = [], set()
    for r in sorted(ex, key=lambda r: (r["popularity"] is None, -(r["popularity"] or 0), r["track_line"])):
        if r["track_line"] not in seen:
            seen.add(r["track_line"])
            tracks.append(r)
    dim_track = {}
    for i, r in enumerate(tracks):
        dim_track[i + 1] = dict(track_name=r["track_name"], duration_minutes=r["duration_min"],
                                spotify_url=r["spotify_url"], album=r["album"],
                                release_date=release_day(r["release_date"]), key_artist=artists[r["primaryName"]][0])
    # dim_title
    dim_title = {}
    for r in ex:
        if r["tconst"] not in dim_title:
            adult = num(r["isAdult"])
            dim_title[r["tconst"]] = dict(
                title=r["primaryTitle"], original_title=r["originalTitle"],
                is_adult=None if adult is None else int(adult) != 0, runtime_minutes=r["runtimeMinutes"],
                type=r["titleType"].lower(), start_year=r["startYear"], end_year=r["endYear"],
                key_artist=artists[r["primaryName"]][0])
    # genres
    genre_keys, bridge_g, done = {}, set(), set()
    for r in ex:
        if r["tconst"] in done:
            continue
        done.add(r["tconst"])
        for tok in r["genres"].split(","):
            g = clean(tok)
            genre_keys.setdefault(g, len(genre_keys) + 1)
            bridge_g.add((r["tconst"], genre_keys[g]))
    # professions
    prof_keys, bridge_p, done = {}, set(), set()
    for r in ex:
        pair = (r["primaryName"], r["primaryProfession"])
        if pair in done:
            continue
        done.add(pair)
        for tok in r["primaryProfession"].split(","):
            p = clean(tok)
            if p == "":
                continue
            prof_keys.setdefault(p, len(prof_keys) + 1)
            bridge_p.add((artists[r["primaryName"]][0], prof_keys[p]))
    # fact
    by_name_artist = {(v["track_name"], v["key_artist"]): k for k, v in dim_track.items()}
    by_name = defaultdict(list)
    for k, v in dim_track.items():
        by_name[v["track_name"]].append(k)
    fact = set()
    for m in link_rows:
        row = dict(zip(LINK, m))
        if row["primaryName"] not in artists:
            continue
        ka = artists[row["primaryName"]][0]
        if track_lookup == "name":
            kts = by_name.get(row["track_name"], [])
        else:
            kt = by_name_artist.get((row["track_name"], ka))
            kts = [] if kt is None else [kt]
        for kt in kts:
            title = dim_title.get(row["tconst"])
            rd = dim_track[kt]["release_date"]
            if title is None or rd is None or title["start_year"] is None or rd.year > title["start_year"]:
                continue
            fact.add((kt, row["tconst"], ka, row["popularity"], row["averageRating"], row["numVotes"], row["fuzzy_score"]))
    return dict(
        dim_artist={v[0]: dict(artist_name=n, birth_year=v[1], death_year=v[2]) for n, v in artists.items()},
        dim_track=dim_track, dim_title=dim_title,
        dim_genre={v: g for g, v in genre_keys.items()}, bridge_genre=bridge_g,
        dim_profession={v: p for p, v in prof_keys.items()}, bridge_profession=bridge_p,
        fact=fact,
    )


def build(data_dir: str) -> dict:
    raw = {n: load(data_dir, n) for n in ["tracks", "titles", "ratings", "people"]}
    ct, cti, cr, cp = clean_tracks(raw["tracks"]), clean_titles(raw["titles"]), clean_ratings(raw["ratings"]), clean_people(raw["people"])
    rt = rated_titles(cti, cr)
    cr_ = credits(cp, rt)
    ex = exact_join(ct, cr_)
    cand = candidates(ct, cr_)
    inc = inclusion(cand)
    fz = fuzzy(cand)
    fo = fuzzy_only(fz, inc)
    lk = links(inc, fo)
    return dict(raw=raw, clean_tracks=ct, clean_titles=cti, clean_ratings=cr, clean_people=cp,
                rated_titles=rt, credits=cr_, exact=ex, candidates=cand, inclusion=inc, fuzzy=fz,
                fuzzy_only=fo, links=lk, warehouse=warehouse(ex, lk))
