"""The stages of the corpus pipeline on rows that repeat ids and texts."""

from collections import Counter

import corpus_pipeline
from tests.llm.test_pairs import plain_fingerprint

PROSE = " ".join(f"word{k}" for k in range(60))
OTHER = " ".join(f"other{k}" for k in range(60))


def test_one_of_each_group_stays(spark, odd_docs):
    # Made-up rows: 3 is repeated, 5 stands for a copy of 3 and for a text of its own.
    rows = [(3, PROSE), (3, PROSE), (5, PROSE), (5, OTHER), (7, OTHER.upper()), (None, PROSE), (9, None), (9, None), (10, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert Counter(map(tuple, kept.collect())) == Counter([(3, PROSE), (5, OTHER), (None, PROSE), (9, None)])
    assert corpus_pipeline.drop_near_duplicates(spark, odd_docs.limit(0), "").count() == 0


def test_other_text_of_a_near_copys_id_stays(spark):
    # Made-up rows: 5 stands for a near copy of 3 and for a text of its own, which 7 repeats.
    text = " ".join(f"word{k}" for k in range(600))
    near = next(t for t in (f"{text} end{k}" for k in range(100))
                if 0 < (plain_fingerprint(t) ^ plain_fingerprint(text)).bit_count() <= 2)
    docs = spark.createDataFrame([(3, text), (5, near), (5, OTHER), (7, OTHER)], "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(map(tuple, kept.collect())) == [(3, text), (5, OTHER)]


def test_mix_takes_no_row_more_than_twice(spark, odd_docs):
    mixed = corpus_pipeline.mix_to_targets(spark, odd_docs, "")
    assert mixed.columns == odd_docs.columns
    taken, given = Counter(map(tuple, mixed.collect())), Counter(map(tuple, odd_docs.collect()))
    assert taken and all(n <= 2 * given[row] for row, n in taken.items())
    assert corpus_pipeline.mix_to_targets(spark, odd_docs.limit(0), "").count() == 0
