import random

from hydrolake.llm.near_duplicates import near_duplicates
from hydrolake.llm.sharding import propagate, shard
from hydrolake.llm.url_rules import judge_urls


def brute_components(rows, n, percent):
    sets = {}
    for key, text in rows:
        words = (text or "").lower().split()
        sets[key] = {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()
    root = {key: key for key in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and root[a] > root[b]:
                    root[a], changed = root[b], True
    return root


def test_near_duplicates_match_brute_force(spark, prose):
    draw, rows = random.Random(2), []
    for group in range(12):
        words = prose(group, 90).split()
        for _ in range(10):
            copy = list(words)
            for _ in range(draw.randrange(0, 9)):
                copy[draw.randrange(len(copy))] = "changed"
            rows.append((len(rows), " ".join(copy)))
    rows += [(200, None), (201, ""), (202, "one two"), (203, "One\ttwo"), (204, rows[0][1])]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85).collect()
    wanted = brute_components(rows, 3, 85)
    assert {r.doc_id: r.component_id for r in found} == wanted
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_near_duplicates_of_odd_rows(odd_docs):
    rows = near_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert {r.component_id for r in rows if r.doc_id in (6, 7)} == {6}
    assert all(r.kept for r in rows if r.doc_id is None)
    assert near_duplicates(odd_docs.limit(0)).count() == 0


def test_shards_are_even_and_keep_copies_together(spark, odd_docs):
    rows = [(i, f"text {i // 5}" if i < 200 else f"single {i}") for i in range(503)]
    found = shard(spark.createDataFrame(rows, "doc_id long, text string"), 8).collect()
    slots = {}
    for r in found:
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(map(len, slots.values())) == [62] + [63] * 7
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    text, shards = dict(rows), {}
    for r in found:
        shards.setdefault(text[r.doc_id], set()).add(r.shard)
    assert sum(len(s) - 1 for s in shards.values()) <= 4
    one_group = shard(spark.createDataFrame([(i, "same") for i in range(90)], "doc_id long, text string"), 4).collect()
    assert sorted(sum(r.shard == s for r in one_group) for s in range(4)) == [22, 22, 23, 23]
    assert shard(odd_docs, 3).count() == odd_docs.count() and shard(odd_docs.limit(0), 3).count() == 0


def test_a_frequent_text_fills_whole_shards_and_divides_no_other_group(spark):
    rows = [(i, "frequent" if i < 2000 else f"text {i // 2}" if i < 4400 else f"single {i}") for i in range(6000)]
    found = shard(spark.createDataFrame(rows, "doc_id long, text string"), 8).collect()
    text, shards = dict(rows), {}
    for r in found:
        shards.setdefault(text[r.doc_id], set()).add(r.shard)
    assert len(shards.pop("frequent")) == 3
    assert {len(s) for s in shards.values()} == {1}
    assert sorted((r.shard, r.slot) for r in found) == [(s, i) for s in range(8) for i in range(750)]


def test_groups_of_a_small_table_move_to_the_shards_that_hold_most_of_them(spark):
    home = lambda held, shard: (held, held * 10 + shard, shard)
    rows = [(f"g{i}", 5, [home(3, i % 4), home(2, (i + 1) % 4)]) for i in range(12)] + [("h", 4, [home(4, 0)]), ("wide", 9, [home(9, 1)])]
    free = [15, 15, 15, 23]
    joined, left = propagate(spark.createDataFrame(
        rows, "_group string, _n long, _homes array<struct<_held: long, _tie: long, _home: int>>"), free, 1)
    found = {r["_group"]: r["_shard"] for part in joined for r in part.collect()}
    assert [r["_group"] for r in left.collect()] == [name for name, n, _ in rows if name not in found]
    assert all(n > max(free) for name, n, _ in rows if name not in found)
    assert sum(found.get(f"g{i}") == i % 4 for i in range(12)) >= 9
    assert sum(free) == 68 - sum(n for name, n, _ in rows if name in found) and min(free) >= 0


def brute_verdict(url, rules):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    end = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
    host, path = rest[:end].lower(), rest[end:]
    for c in "?#":
        path = path.split(c)[0]
    fitting = [(len(h + p), a, h + p) for h, p, a in rules
               if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fitting)[:0:-1] if fitting else (None, "allow")))


def test_url_rules_match_brute_force(spark):
    draw = random.Random(3)
    host = lambda: ".".join(draw.choice(["a", "b", "a-b", "com"]) for _ in range(draw.randrange(1, 5)))
    rules = [(h, p, draw.choice(["allow", "block"])) for h, p in
             {(host(), draw.choice(["/", "/x/", "/x/y", ""])) for _ in range(40)}]
    urls = [f"http://{host()}{draw.choice(['', '/', '/x/', '/x/y?q', '/z#/x/', '?/x/'])}" for _ in range(400)]
    urls += [None, "", "no scheme", "://", "HTTP://A.COM/X://b", "http://com", "http://com"]
    pages = spark.createDataFrame([(u, "own") for u in urls], "url string, rule string")
    table = spark.createDataFrame(rules + [(None, "/", "block")], "host string, path string, action string")
    found = [(r.url, (r.host, r.path, r.rule, r.verdict)) for r in judge_urls(pages, table).collect()]
    assert len(found) == len(urls)
    for url, verdict in found:
        assert verdict == brute_verdict(url, rules), url
    assert {r.verdict for r in judge_urls(pages, table.limit(0)).collect()} == {"allow"}
