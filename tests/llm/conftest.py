import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, hits string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: null, empty and very long texts, repeated rows, near copies, null ids and clashing columns."""
    prose = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau upsilon"
    longer = " ".join(f"{w}{k}" for k in range(40) for w in prose.split())
    rows = [
        (1, prose), (2, prose.upper()), (3, longer), (4, longer + " end"), (5, None), (6, ""), (7, " \n\t "),
        (8, "one"), (9, "Ünïcode wörds, and 日本語 text\u00a0here"), (10, "x" * 50_000), (11, "a a a a a\na a a a a\na a a a a\n" * 20),
        (11, "a a a a a\na a a a a\na a a a a\n" * 20), (None, "no id here"), (12, "before " + prose + " after"),
    ]
    sources = ["s1", "s2", None, "s1"]
    return spark.createDataFrame([(i, t, "en", sources[k % 4], None, "clash", "clash") for k, (i, t) in enumerate(rows)], SCHEMA)
