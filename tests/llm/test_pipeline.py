from playlog.llm.common import written


def test_stages_keep_their_promises(spark):
    import corpus_pipeline
    words = "the fox runs over the hill and back to its den while rain falls on old stones near our house".split()
    text = lambda i: " ".join(words[(i * 5 + k * (1 + i % 7) + k // 9) % len(words)] for k in range(80))
    rows = [(i, text(i), "en", f"s{i % 3}", 0) for i in range(60)]
    rows += [(100 + i, text(0), "en", "s0", 0) for i in range(5)] + [(200, None, "en", None, None), (201, "1 2 3", None, "s1", 5)]
    rows += [(300, text(3) + " mail jo@example.com", "en", "s1", 0), rows[7]]          # a made-up address
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").selectExpr("*", "1 AS copies")
    kept = []
    for name, stage in corpus_pipeline.STAGES:
        docs = written(stage(spark, docs, ""), "stage")
        kept.append({r.doc_id: r for r in docs.collect()})
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == list(corpus_pipeline.COLUMNS)
    assert set(kept[0]) == {r[0] for r in rows} - {200, 201}
    assert 0 in kept[1] and not {100, 101, 102, 103, 104} & set(kept[1])
    assert all("@" not in r.text for r in kept[2].values()) and set(kept[2]) == set(kept[1])
    assert set(kept[3]) <= set(kept[2]) and set(kept[4]) == set(kept[3])
    assert all(r.n_tokens == len(r.ids) > 0 for r in kept[4].values())
