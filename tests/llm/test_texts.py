"""Toxicity, licenses, URLs, main text and repetition."""

import os
import random
from pathlib import Path

from pyspark.sql import functions as F

from ratecast.llm import licenses, main_text, queries, repetition, toxicity, urls


def test_toxicity_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scores = queries.score_toxicity(spark, folder).filter("held_out").join(queries.table(spark, folder, "labels"), "doc_id")
    counts = {(r["toxic"], r["predicted"]): r["count"] for r in scores.groupBy("toxic", "predicted").count().collect()}
    assert counts[1, 1] / (counts[1, 1] + counts.get((1, 0), 0)) > 0.85
    assert counts[0, 0] / (counts[0, 0] + counts.get((0, 1), 0)) > 0.95


def test_disguised_insults(spark, odd_docs):
    # Made-up texts: invented insults between random words.
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("bdfgklmnprst") + draw.choice("aeiou") for _ in range(draw.randint(1, 3)))
    clean = [" ".join(word() for _ in range(40)) for _ in range(300)]
    toxic = [" ".join([*(word() for _ in range(30)), *draw.choices(["grumbwit", "zockelhead"], k=3)]) for _ in range(100)]
    model = toxicity.fit_texts(clean + toxic, [0] * 300 + [1] * 100)
    texts = ["bada grumbwit " * 3, "bada g-r-u-m-b-w-i-t " * 3, "bada g r u m b w i t, " * 3, "bada grum*bwit " * 3, "bada fego pisa " * 3]
    frame = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, text string")
    score = [r[0] for r in frame.orderBy("k").select(toxicity.toxicity_score(spark, model, F.col("text"))).collect()]
    assert min(score[:4]) > 0.5 > score[4]
    odd = odd_docs.select(toxicity.toxicity_score(spark, model, F.col("text")).alias("score"))
    assert odd.filter("score between 0 and 1").count() == odd_docs.count()
    assert toxicity.fit_texts([], []).probability([[0, 0, 0, 0]])[0] < 0.5


def test_license_notices():
    text = ("Some prose. Licensed under the Apache License, Version 2.0.\nMore prose about a driving licence.\n"
            "This work is licensed under the GNU General Public License, version 2.")
    assert [n["license"] for n in licenses.find_notices(text)] == ["Apache-2.0", "GPL-2.0"]
    changed = licenses.find_notices("Licensed under the Apache License, Version 3.0.")
    assert changed[0]["changes"] == ["- 2.0", "+ 3.0"]
    assert licenses.find_notices(None) == licenses.find_notices("") == []


def test_license_notices_in_other_words():
    found = lambda text: [(n["license"], n["changes"]) for n in licenses.find_notices(text)]
    assert found("Licensed under the MIT License.") == [("MIT", [])]
    assert found("Foo is licensed under the Apache License, Version 2.0.") == [("Apache-2.0", [])]
    assert found("Use it under the MIT License or the Apache License, Version 2.0, as you like.") == [("MIT", []), ("Apache-2.0", [])]
    assert found("We ship it under version 3 of the GNU General Public License.") == [("GPL-3.0", [])]
    assert found("SPDX-License-Identifier: BSD-3-Clause") == [("BSD-3-Clause", [])]
    assert found("Licensed under the Apache License, see below.") == [("Apache", [])]
    assert found("Released under a driving licence mit Freude. The MIT License is short.") == []


def test_a_license_named_far_behind_its_declaration():
    found = lambda text: [(n["license"], n["at"]) for n in licenses.find_notices(text)]
    parts = ", ".join(f"part{k}" for k in range(400))
    assert len(parts) > 2000 and found(f"A sentence. Licensed under, for {parts}, the MIT License.") == [("MIT", 12)]
    assert found(f"It is licensed as a whole. {parts.capitalize()} and the MIT License are named.") == []
    assert found("This text is not under the GPL.") == []
    assert [n for n, _ in found("Use it under the Apache 2 license. The rest is under the ISC License.")] == ["Apache-2.0", "ISC"]


def test_license_texts_to_their_end():
    found = lambda text: [(n["license"], n["changes"]) for n in licenses.find_notices(f"Some prose.\n\n{text}\n\nMore prose.")]
    folder = Path(licenses.__file__).parent / "license_texts"
    for file in folder.iterdir():
        assert found(file.read_text()) == [(file.name.removesuffix(".txt").removesuffix(".header"), [])]
    clause = "The Software shall be used for Good, not Evil."
    added = [f"+ {w}" for w in licenses.wording(clause)]
    mit = (folder / "MIT.txt").read_text()
    assert found(mit + clause) == found(mit.rstrip() + "\n\n" + clause) == [("MIT", added)]
    [(name, changes)] = found(mit.replace("THE SOFTWARE IS", clause + "\n\nTHE SOFTWARE IS", 1))
    assert name == "MIT" and len(changes) == len(added)
    assert found(mit[:400]) == [("MIT", [])]
    assert found("Licensed under the Apache License, Version 2.0 with LLVM exceptions.") == [("Apache-2.0", ["+ with", "+ llvm", "+ exceptions"])]
    assert len(licenses.find_notices("Licensed under the MIT License.\n" * 3000)) == 3000


def test_url_rules_and_model(spark):
    rows = [("http://WWW.Example.com/en/x?q#f", "www.example.com", "/en/x", "www.example.com/en/", "allow"),
            ("http://a.example.com/en/", "a.example.com", "/en/", "example.com/en/", "block"),
            ("https://shop.net/es", "shop.net", "/es", None, None), ("https://shop.net/es/1", "shop.net", "/es/1", "net/es/", "block"),
            ("no scheme", "", "", None, None), (None, "", "", None, None), ("x://h?u://k/p", "h", "", None, None)]
    host, path = urls.host_of(F.col("url")), urls.path_of(F.col("url"))
    rule, verdict = urls.longest_rule(host, path, queries.URL_RULES)
    frame = spark.createDataFrame([(r[0],) for r in rows], "url string")
    assert [tuple(r) for r in frame.select("url", host, path, rule, verdict).collect()] == rows
    seen = spark.createDataFrame([("mega-casino.org", "/en/4"), ("garden-notes.org", "/en/4"), ("", "")], "h string, p string")
    score = [r[0] for r in seen.select(urls.unwanted(F.col("h"), F.col("p"))).collect()]
    assert score[0] > 0.5 > max(score[1:])


def test_url_model_on_new_hosts_of_known_words():
    table = urls.training_urls()
    found = flagged = 0
    for fold in range(5):
        weights, intercept = urls.fit_url_filter([row for k, row in enumerate(table) if k % 5 != fold])
        for url, label in table[fold::5]:
            grams = urls.ngram_buckets(*urls.split_url(url))
            blocked = weights[grams].sum() / len(grams) ** 0.5 + intercept >= 0
            found, flagged = found + (blocked and label), flagged + (blocked and not label)
    assert found > 0.65 * sum(label for _, label in table) and flagged < 0.02 * len(table)


def test_main_text():
    page = """<html><head><title>T</title><script>var a = "</p>";</script></head><body><div class="cookie-notice">We use cookies</div>
    <nav><ul><li><a href=/>Home</a></li></ul></nav><article><header><h1>A &amp; B</h1></header><p>First   long paragraph of
    text<br>that goes on.<p>Short.</p><div class="ad">Buy now</div><ul><li>Point</li></ul><p>Last <b>one.</p></article>
    <section id="comments"><p>I disagree with all of this at length.</p></section><aside>More</aside><footer>Imprint</footer></body></html>"""
    assert main_text.main_text(page) == "A & B\nFirst long paragraph of text that goes on.\nShort.\nPoint\nLast one."
    menu = "<div>" + "<a href=/x>Go</a> " * 30 + "</div>"
    assert main_text.main_text(f"<body>{menu}<div><p>{'Plain words. ' * 20}</p></div></body>") == ("Plain words. " * 20).strip()
    assert main_text.main_text(None) == main_text.main_text("") == main_text.main_text("<p></p>") == ""


def test_main_text_without_end_of_head():
    head = "<html><head><meta charset=utf-8><title>T</title><template><p>Not shown</p></template><style>p {}</style>"
    for start in ("<body><p>", "<p>", "<b>", "<br>", "\n"):
        assert main_text.main_text(f"{head}{start}Plain words.") == "Plain words."
    assert main_text.main_text(f"{head}<noscript><body><p>Plain words.") == "Plain words."
    assert main_text.main_text(f"{head}</head><body><p>Plain words.") == "Plain words."


def test_main_text_of_pages_built_from_divs():
    long, menu = ("Plain words. " * 30).strip(), "<div>" + "<a href=/x>Go</a> " * 9 + "</div>"
    blocks = ["Title", long, "A short one.", "Yes.", "No.", "So it went on.", "Why?", "Because.", "Indeed.", long, "The end."]
    for before, after in [("<div>", "</div>"), ("<div><p>", "</p></div>"), ("<div><div><p>", "</p></div></div>"),
                          ("<section><div>", "</div></section>"), ("<table><tr><td>", "</td></tr></table>")]:
        body = "".join(before + b + after for b in blocks)
        assert main_text.main_text(f"<body>{menu}<div>{body}</div>{menu}</body>") == "\n".join(blocks)
        assert main_text.main_text(f"<body>{menu}{body}{menu}</body>") == "\n".join(blocks)
    assert main_text.main_text(f"<div>{long}<div>A quote.</div>{long}</div>") == f"{long}\nA quote.\n{long}"
    assert main_text.main_text(f"<div>A lead.<div>{long}</div></div>{menu}") == f"A lead.\n{long}"
    # The heading stands beside the wrapper of the paragraphs.
    body = "".join(f"<div><p>{b}</p></div>" for b in blocks[1:])
    assert main_text.main_text(f"<body>{menu}<div><div><h1>Title</h1></div><div>{body}</div></div></body>") == "\n".join(blocks)


def test_main_text_keeps_what_names_and_forms_only_surround():
    long = ("Plain words. " * 30).strip()
    assert main_text.main_text(f"<body><form><p>{long}</p><p>End.</p><select><option>1</select></form></body>") == f"{long}\nEnd."
    assert main_text.main_text(f'<body><div class="container with-sidebar"><p>{long}</p><div class="sidebar">More</div></div></body>') == long
    article = f'<p>{long}</p><p class="market-share">It has half the market.</p><h2 id="related-work">Related work</h2><p class="ad">Buy</p>'
    assert main_text.main_text(f"<article>{article}</article>") == f"{long}\nIt has half the market.\nRelated work"
    assert main_text.main_text(f"<article><p>{long}</p></article><article><p>Short.</p></article>") == f"{long}\nShort."
    nested = '<div class="widget">' * 30 + f"<p>{long}</p>" + "</div>" * 30
    assert main_text.main_text(nested) == long


def test_repetition(spark, odd_docs):
    draw = random.Random(1)
    fresh = " ".join(f"w{draw.randrange(5000)}" for _ in range(400))
    limits = repetition.RepetitionLimits()
    found = repetition.measure(fresh, limits)
    assert (found["n_words"], found["n_repeat_words"], found["gram_excess"]) == (400, 0, 0)
    twice = repetition.measure(fresh + "\n" + fresh + "\n# x", limits)
    assert (twice["n_repeat_words"], twice["n_dup_lines"], twice["n_symbols"]) == (800, 1, 1) and twice["gram_excess"] > 3
    rows = odd_docs.select(repetition.repetition(F.col("text")).alias("r")).select(repetition.repeats_too_much(F.col("r")).alias("x"))
    assert rows.filter("x").count() == 2
