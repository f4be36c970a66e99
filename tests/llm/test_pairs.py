"""Near-duplicates and benchmark passages against brute force."""

import random
import re

import numpy as np
import xxhash

from ratecast.llm import decontamination, near_duplicates
from ratecast.llm.components import connected_components

AZ = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(AZ))
    shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def plain_components(nodes, linked):
    low = {n: n for n in nodes}
    for _ in nodes:
        for a, b in linked:
            low[a] = low[b] = min(low[a], low[b])
    return low


def test_documents_match_brute_force(spark, odd_docs):
    got = near_duplicates.near_duplicates(spark, odd_docs).collect()
    assert len(got) == odd_docs.count()
    prints = {r["doc_id"]: plain_fingerprint(r["text"]) for r in odd_docs.collect()}
    ids = [i for i in prints if i is not None]
    low = plain_components(ids, [(a, b) for a in ids for b in ids if (prints[a] ^ prints[b]).bit_count() <= 2])
    for r in got:
        assert r["fingerprint"] % (1 << 64) == prints[r["doc_id"]]
        assert r["component_id"] == (None if r["doc_id"] is None else low[r["doc_id"]])
    assert near_duplicates.near_duplicates(spark, odd_docs.limit(0)).count() == 0


def test_links_of_clustered_fingerprints(spark):
    draw = random.Random(3)
    values = {draw.getrandbits(64) for _ in range(60)}
    for v in list(values)[:20]:
        for _ in range(8):
            values.add(v := v ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64)))
    values = sorted(values)
    nodes = spark.createDataFrame([(k, int(np.uint64(v).astype(np.int64))) for k, v in enumerate(values)], "node long, fp long")
    found = connected_components(spark, near_duplicates.link_fingerprints(nodes, 2))
    low = plain_components(range(len(values)), [(a, b) for a in range(len(values)) for b in range(a)
                                                if (values[a] ^ values[b]).bit_count() <= 2])
    linked = {r["node"]: r["component"] for r in found.collect()}
    assert {k: linked.get(k, k) for k in low} == low
    assert len(linked) > 100


def test_components_of_a_chain_and_a_star(spark):
    chain = [(k, k + 1) for k in range(100, 140)]
    star = [(7, k) for k in range(8, 60)]
    found = connected_components(spark, spark.createDataFrame(chain + star + [(3, 3)], "a long, b long"))
    assert {r["node"]: r["component"] for r in found.collect()} == {
        **{k: 100 for k in range(100, 141)}, **{k: 7 for k in range(7, 60)}}


def test_benchmark_windows_match_brute_force(spark, odd_docs):
    items = spark.createDataFrame([
        (1, "Alpha, beta; gamma delta epsilon zeta eta theta iota kappa lambda mu"), (2, "one"), (3, None), (4, ""),
        (5, "a a a a a a a a a a a"), (6, "rho sigma tau upsilon never seen words in this item"), (None, "one"),
        (None, "no id here")], "item_id int, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for r in items.collect():
        words = word.findall((r["text"] or "").translate(AZ))
        for k in range(max(1, len(words) - 9)) if words else []:
            windows.setdefault(tuple(words[k:k + 10]), set()).update([str(r["item_id"])] if r["item_id"] is not None else [])
    for block in (200_000, 2):
        for r in decontamination.find_benchmark(spark, odd_docs, items, out="_found", block_windows=block).collect():
            words, hit, owners = word.findall((r["text"] or "").translate(AZ)), set(), set()
            for window, names in windows.items():
                for k in range(len(words) - len(window) + 1):
                    if tuple(words[k:k + len(window)]) == window:
                        hit.update(range(k, k + len(window)))
                        owners |= names
            found = r["_found"]
            assert (found["n_words"], sum(s["stop"] - s["start"] for s in found["spans"]), found["items"]) == (
                len(words), len(hit), sorted(owners))
    none = decontamination.find_benchmark(spark, odd_docs, items.limit(0), out="_found")
    assert none.filter("size(_found.spans) > 0").count() == 0
