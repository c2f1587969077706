"""Near duplicates, nearest neighbours, fixity, URLs and languages against brute force or held-out rows."""

import math
import random

import numpy as np
import xxhash

from touchline.llm import fixity, language, links, neighbours, simhash, urls


def _fingerprint(text):
    words = "".join(c.lower() if c < "\x80" else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _smallest_reachable(fingerprints, radius):
    """fingerprints: key to bits."""
    component = dict(zip(fingerprints, fingerprints))
    changed = True
    while changed:
        changed = False
        for a, x in fingerprints.items():
            for b, y in fingerprints.items():
                if (x ^ y).bit_count() <= radius and component[b] < component[a]:
                    component[a], changed = component[b], True
    return component


def test_links_of_dense_groups_and_chains(spark):
    """A chain of small steps, a dense cloud and lone fingerprints; ids in random order."""
    draw = random.Random(2)
    bits, chain = [], draw.getrandbits(64)
    for _ in range(40):
        for b in draw.sample(range(64), 4):
            chain ^= 1 << b
        bits.append(chain)
    centre = draw.getrandbits(64)
    bits += [centre ^ sum(1 << b for b in draw.sample(range(0, 64, 5), draw.randint(0, 4))) for _ in range(300)]
    bits = list(dict.fromkeys(bits + [draw.getrandbits(64) for _ in range(200)]))
    draw.shuffle(bits)
    rows = spark.createDataFrame([(i, b - (1 << 64) if b >> 63 else b) for i, b in enumerate(bits)], "id long, bits long")
    found = links.components(simhash.link(rows, 4), "a", "b").collect()
    expected = {a: c for a, c in _smallest_reachable(dict(enumerate(bits)), 4).items()}
    got = {r["node"]: r["component"] for r in found}
    assert {a: got.get(a, a) for a in expected} == expected


def test_nearest_vectors(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(20, 16))
    points = centres[rng.integers(0, 20, 3000)] + 0.4 * rng.normal(size=(3000, 16))
    points[100:400] = points[100]  # one vector many times
    rows = [(i, [float(x) for x in p], i % 3) for i, p in enumerate(points)]
    rows += [(5000, None, 0), (5100, [0.0] * 16, 0), (5200, [math.nan] * 16, 0), (5300, [None] * 16, 0), (5400, [], 0), (5500, [1.0], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, list int")
    found = neighbours.nearest(table, table.where("vec_id % 100 = 0")).collect()
    hits = 0
    for q in range(0, 3000, 100):
        own = sorted((r for r in found if r["query_id"] == q), key=lambda r: r["rank"])
        distance = np.sqrt(np.square(points - points[q]).sum(axis=1))
        best = [i for i in np.lexsort((np.arange(3000), distance)) if i != q][:10]
        assert [r["rank"] for r in own] == list(range(1, 11))
        assert np.allclose([r["score"] for r in own], distance[[r["vec_id"] for r in own]], atol=1e-12)
        hits += len({r["vec_id"] for r in own} & set(best))
    assert len(found) == 300 and hits >= 0.9 * 300
    few = neighbours.nearest(table.where("vec_id < 3"), table.where("vec_id = 0")).collect()
    assert {(r["query_id"], r["vec_id"]) for r in few} == {(0, 1), (0, 2)}
    assert neighbours.nearest(table.where("false"), table).collect() == []


def test_fixity_names_the_damaged_records(spark):
    records = [(i, f"http://a/{i}", None if i % 7 == 0 else f"body {i}") for i in range(0, 9000, 2)] + [(10, "twice", ""), (None, "no place", "x")]
    schema = "page_id long, url string, html string"
    replica = [r for r in records if r[0] != 4000] + [(8999, "new", "new")]
    replica[21] = (42, "http://a/42", "")  # null became empty
    original = spark.createDataFrame(records, schema)
    found = fixity.audit(original, spark.createDataFrame(replica, schema).repartition(5), "page_id", ["url", "html"]).collect()
    assert {(r["page_id"], r["status"]) for r in found} == {(4000, "missing"), (8999, "extra"), (42, "changed")}
    assert fixity.audit(original, original.repartition(3), "page_id", ["url", "html"]).collect() == []
    assert fixity.audit(original.where("false"), original.where("false"), "page_id", ["url", "html"]).collect() == []


def test_url_rules_and_model(spark):
    """Hosts are made up; shops under .com teach what is blocked."""
    draw = random.Random(6)
    word = lambda pool: "".join(draw.choices(pool, k=4))
    good, bad = ["lib", "ora", "museum", "edu"], ["pill", "casino", "xxx", "win"]
    rows = [(i, f"https://{word(good)}.org/{word(good)}") for i in range(400)] + [(i, f"http://{word(bad)}.bad.com/{word(bad)}") for i in range(400, 800)]
    rows += [(i, f"https://{word(good)}.net/{word(good)}") for i in range(800, 900)] + [(i, f"http://{word(bad)}.net/{word(bad)}") for i in range(900, 1000)]
    odd = {1000: None, 1001: "", 1002: "no scheme", 1003: "HTTP://A.Bad.COM/x?y#z", 1004: "http://org", 1005: "x://bad.com/ok/a", 1006: "http://bad.com?q://", 1007: "http://notbad.com/"}
    pages = spark.createDataFrame(rows + list(odd.items()) + [(0, rows[0][1])], "page_id long, url string").selectExpr("*", "'x' host", "1 score")
    found = urls.judge(pages, ["org/", "bad.com/ok/"], ["bad.com/"]).collect()
    assert len(found) == len(rows) + len(odd) + 1
    by = {r["page_id"]: r for r in found}
    assert [by[i]["rule"] for i in (0, 400, 800, 1003, 1004, 1005, 1006, 1007)] == ["org/", "bad.com/", None, "bad.com/", None, "bad.com/ok/", None, None]
    assert [tuple(by[i])[1:3] for i in (1000, 1002, 1003, 1006)] == [("", ""), ("", ""), ("a.bad.com", "/x"), ("bad.com", "")]
    assert by[1000]["verdict"] == by[1001]["verdict"] == "allow" and by[1005]["verdict"] == "allow"
    right = sum(by[i]["verdict"] == ("allow" if i < 900 else "block") for i in range(800, 1000))
    assert right >= 190
    assert urls.judge(pages.where("false"), ["org/"], ["bad.com/"]).collect() == []


def test_queries_count_in_urls(spark):
    """Hosts and queries are made up; all URLs have the same path, and only the query tells them apart."""
    draw = random.Random(7)
    good, bad = ["library", "museum", "school"], ["casino", "pills", "jackpot"]
    name = lambda: "".join(draw.choices("abcdefgh", k=6))
    rows = [(i, f"http://{name()}.{place}/index.php?q={draw.choice(words)}") for i, (place, words) in enumerate([("good.net", good), ("evil.net", bad)] * 200)]
    rows += [(1000, "http://shop.info/index.php?q=casino"), (1001, "http://shop.info/index.php?q=library"), (1002, "http://shop.info/index.php#jackpot")]
    found = {r["page_id"]: r for r in urls.judge(spark.createDataFrame(rows, "page_id long, url string"), ["good.net/"], ["evil.net/"]).collect()}
    assert [found[i]["verdict"] for i in (1000, 1001, 1002)] == ["block", "allow", "block"]
    assert {(found[i]["host"], found[i]["path"]) for i in (1000, 1001, 1002)} == {("shop.info", "/index.php")}


def test_word_probability_sums_over_all_segmentations():
    pieces = ("▁", "a", "b", "ab", "▁a", "▁ab", "ba")
    rng = np.random.default_rng(1)
    probability = np.vstack([rng.uniform(0.05, 0.2, (len(pieces), 2)), [[1e-7, 1e-7]]])
    model = language.LanguageModel(pieces, ("x", "y"), probability)

    def total(text, k):
        return 1.0 if not text else sum(probability[i, k] * total(text[len(p) :], k) for i, p in enumerate(pieces) if text.startswith(p))

    words = ["a", "ab", "abba", "bab", "aabbab"]
    assert np.allclose(language.word_scores(words, model), [[math.log(total("▁" + w, k)) for k in (0, 1)] for w in words])
