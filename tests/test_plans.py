"""Plan shape: no Python evaluation, no cartesian products, partial top-k."""

from ratecast.plans import queries as q


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_cf_plan_is_jvm_only_without_cartesian(spark, sf0001):
    plan = _plan(q.item_cf_predict(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_top_neighbors_limits_before_the_shuffle(spark, sf0001):
    df = q.top_neighbors(spark, sf0001)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_scans_prune_columns(spark, sf0001):
    plan = _plan(q.business_features(spark, sf0001))
    assert "ReadSchema: struct<business_id:string,stars:double,review_count:bigint,is_open:bigint>" in plan


def test_running_weights_join_the_ratings_with_themselves_once(spark, sf0001):
    from ratecast.operators import similarity
    from ratecast.plans.tables import Tables

    ratings = Tables(spark, sf0001).ratings()
    rows = similarity.pair_rows(ratings)
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("Join Inner") == 1
    # Long folder names would be cut off in the plan.
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    predicted = _plan(q.item_cf_prefix(spark, sf0001))
    assert "running-weights" in predicted and "pair-rows" not in predicted


def test_recommendations_unfold_similar_businesses_after_the_shuffle(spark, sf0001):
    from ratecast.operators import recommend
    from ratecast.plans.tables import Tables

    t = Tables(spark, sf0001)
    plan = _plan(recommend.recommend(t.ratings(), t.business().select("business_id"), t.similarity()))
    # Parents stand above their inputs.
    assert plan.index("Generate explode(reach") < plan.index("REPARTITION_BY_COL")
    assert plan.count("Generate explode(reach") == 1


def test_co_ratings_of_most_pairs_are_shuffled_once(spark, sf0001):
    from ratecast.operators import similarity
    from ratecast.plans.tables import Tables

    lines = _plan(similarity.prefix_pearson(Tables(spark, sf0001).ratings())).split("\n")
    union = next(k for k, line in enumerate(lines) if line.strip(" :+-") == "Union")
    at = lines[union].index("Union")
    second = next(k for k in range(union + 1, len(lines)) if lines[k][at:at + 2] == "+-")
    assert sum("Exchange hashpartitioning(lo" in line for line in lines[union:second]) == 1


def _shuffles_above(plan: str, text: str) -> list[int]:
    """For each scan of a table, the number of shuffles between it and the join that it feeds."""
    lines, found = plan.split("\n"), []
    for k, line in enumerate(lines):
        if "Scan parquet" in line and text in line:
            depth, shuffles = len(line) - len(line.lstrip(" :+-")), 0
            for above in reversed(lines[:k]):
                at = len(above) - len(above.lstrip(" :+-"))
                if at < depth:
                    if "Join" in above:
                        break
                    depth, shuffles = at, shuffles + ("Exchange" in above)
            found.append(shuffles)
    return found


def test_requests_look_up_stored_pairs_once_and_without_a_shuffle(spark, sf0001):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # Tables of a real size are not broadcast.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        assert _shuffles_above(_plan(q.item_cf_predict(spark, sf0001)), "similarity-corated") == [0]
        assert _shuffles_above(_plan(q.item_cf_prefix(spark, sf0001)), "running-weights") == [0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_running_weights_tell_the_number_of_co_raters(spark, sf0001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plan = _plan(q.item_cf_prefix(spark, sf0001))
    assert "running-weights" in plan and "similarity-corated" not in plan


def test_a_table_stored_by_key_is_opened_again_and_grouped_without_a_shuffle(spark, tmp_path):
    from ratecast.operators.model import write_by_key

    rows = spark.createDataFrame([(f"a{k % 7}", f"b{k % 3}", k) for k in range(50)], "lo string, hi string, v int")
    first = write_by_key(spark, rows, f"file://{tmp_path}/pairs", ["lo", "hi"])
    again = write_by_key(spark, rows.where("v < 0"), f"file://{tmp_path}/pairs", ["lo", "hi"])
    assert sorted(first.collect()) == sorted(again.collect()) == sorted(rows.collect())
    assert "Exchange" not in _plan(again.groupBy("lo", "hi").count())
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("ratecast_")]
