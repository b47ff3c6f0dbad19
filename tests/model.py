"""A brute-force, row-at-a-time model of the feed rules, for checking the Spark jobs.

It walks each page body with Python's ``json`` module and applies the
admission and validation rules literally. It is only meant for the small
test tables.
"""

from __future__ import annotations

import bisect
import json
import math
import re
from collections import Counter, defaultdict

INT64_MAX = 2**63 - 1
TAGS = ("allergens_tags", "brands_tags", "categories_tags")
NUMBER = re.compile(r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def as_text(value):
    """Render a JSON value as stored text."""
    if value is None:
        return None
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, str):
        return value
    if isinstance(value, int):
        return str(value)
    if isinstance(value, float):
        return repr(value)
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def int_text(value):
    """Integer given as JSON number or quoted digits, else None."""
    if isinstance(value, bool) or value is None:
        return None
    if isinstance(value, int):
        return value
    if isinstance(value, str) and re.fullmatch(r"-?[0-9]+", value):
        return int(value)
    return None


def int64(text):
    if text is None:
        return None
    return int(text) if re.fullmatch(r"[0-9]+", text) and int(text) <= INT64_MAX else None


def admitted(p):
    return isinstance(p, dict) and p.get("lang") == "en" and "product_name" in p


def child_rows(p):
    ing = p.get("ingredients") or []
    nut = p.get("nutriments") or {}
    return bool(ing) or bool(nut) or any(p.get(t) for t in TAGS)


def stored_strings(p):
    out = [p.get("product_name")]
    for i in p.get("ingredients") or []:
        out += [as_text(i.get("id")), as_text(i.get("text"))]
    for t in TAGS:
        out += [as_text(x) for x in p.get(t) or []]
    for k, v in (p.get("nutriments") or {}).items():
        out += [k, as_text(v)]
    return [s for s in out if isinstance(s, str)]


def reason(body):
    if not isinstance(body, str) or not body.strip():
        return "unreadable"
    try:
        env = json.loads(body)
    except ValueError:
        return "unreadable"
    if not isinstance(env, dict):
        return "unreadable"
    products = env.get("products")
    if not isinstance(products, list):
        return "no_products"
    if int_text(env.get("page")) is None:
        return "no_page"
    if any(not isinstance(p, dict) or "lang" not in p for p in products):
        return "no_lang"
    adm = [p for p in products if admitted(p)]
    for p in adm:
        needs = "ingredients" in p or "nutriments" in p or any(p.get(t) for t in TAGS)
        if "id" not in p or ("_id" not in p and needs) or any(t in p and p[t] is None for t in TAGS):
            return "bad_product"
    for p in adm:
        if p["id"] is not None and int64(as_text(p["id"])) is None:
            return "bad_id"
        if child_rows(p) and p.get("_id") is not None and int64(as_text(p["_id"])) is None:
            return "bad_id"
    for p in adm:
        if any(len(s) > 255 for s in stored_strings(p)):
            return "too_long"
    return None


class Model:
    """All derived tables of a feed, computed row by row."""

    def __init__(self, feed_rows):
        seen = {}
        for r in feed_rows:
            seen.setdefault(r["fetch_id"], r)
        self.fetches = list(seen.values())
        self.reasons = {r["fetch_id"]: reason(r["body"]) for r in self.fetches}
        self.products, self.ingredients, self.allergens = [], [], []
        self.nutrients, self.brands, self.categories = [], [], []
        self.log = []
        for r in self.fetches:
            fid = r["fetch_id"]
            if self.reasons[fid] is not None:
                self.log.append((fid, r["page_no"], 0, 0, 0, 0, True))
                continue
            counts = Counter()
            for p in json.loads(r["body"])["products"]:
                if not admitted(p):
                    continue
                pid, cid = int64(as_text(p["id"])), int64(as_text(p.get("_id")))
                self.products.append((pid, p["product_name"]))
                counts["p"] += 1
                for i in p.get("ingredients") or []:
                    self.ingredients.append((cid, as_text(i.get("id")), as_text(i.get("text"))))
                    counts["i"] += 1
                for a in p.get("allergens_tags") or []:
                    self.allergens.append((cid, as_text(a)))
                    counts["a"] += 1
                for k, v in (p.get("nutriments") or {}).items():
                    self.nutrients.append((k, as_text(v), cid))
                    counts["n"] += 1
                for b in p.get("brands_tags") or []:
                    self.brands.append((cid, as_text(b)))
                for c in p.get("categories_tags") or []:
                    self.categories.append((cid, as_text(c)))
            self.log.append((fid, r["page_no"], counts["p"], counts["a"], counts["i"],
                             counts["n"], False))

    def distinct_products(self):
        return len({pid for pid, _ in self.products if pid is not None})

    def prevalence(self, bridge, lookup=None):
        """{(tag, name): num_products} joined to a lookup of (id, name) rows."""
        per_tag = defaultdict(set)
        for pid, tag in bridge:
            if pid is not None:
                per_tag[tag].add(pid)
            else:
                per_tag.setdefault(tag, set())
        out = {}
        for tag, ids in per_tag.items():
            names = {n for i, n in lookup if i == tag and tag is not None} if lookup else {None}
            for name in names or {None}:
                out[(tag, name)] = len(ids)
        return out

    def percent_ranks(self):
        """nutrient_percentiles rows as a Counter of (pid, name, nutrient, text, percentile)."""
        ranked = {"carbohydrates_serving", "proteins_serving", "energy-kcal_serving"}
        names_by_id = defaultdict(list)
        for ppid, pname in self.products:
            names_by_id[ppid].append(pname)
        rows = []
        for name, val, pid in self.nutrients:
            if name not in ranked or pid is None:
                continue
            for pname in names_by_id.get(pid, []):
                rows.append((pid, pname, name, val, None if val is None else float(val)))
        out = Counter()
        by_name = defaultdict(list)
        for r in rows:
            by_name[r[2]].append(r)
        for name, group in by_name.items():
            n = len(group)
            values = sorted(o[4] for o in group if o[4] is not None)
            for r in group:
                v = r[4]
                below = bisect.bisect_left(values, v) if v is not None else len(values)
                pct = 0.0 if n == 1 else below / (n - 1)
                out[(r[0], r[1], r[2], r[3], round(pct, 12))] += 1
        return out


def is_number(text):
    return text is not None and NUMBER.match(text) is not None


def close(a, b, tol=1e-9):
    if a is None or b is None:
        return a is b
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
