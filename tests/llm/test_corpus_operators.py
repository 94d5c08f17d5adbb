"""Operators that compare or place whole corpora, against brute-force versions."""

import random
from collections import Counter

import corpus_pipeline
from corpora import corpus, odd_texts, prose
from terrasift.llm import mixing, near_dedup, sharding
from terrasift.operators.components import connected


def brute_components(texts, width=5, percent=75):
    """Smallest id reachable through pairs of similar texts, by comparing all pairs."""
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        span = min(width, len(words))
        sets.append({tuple(words[i:i + span]) for i in range(len(words) - span + 1)} if words else set())
    root = list(range(len(texts)))
    for i, one in enumerate(sets):
        for k in range(i):
            both = len(one & sets[k])
            if one and sets[k] and 100 * both >= percent * len(one | sets[k]):
                low, high = sorted((root[i], root[k]))
                root = [low if r == high else r for r in root]
    return {i: (len(s), r) for i, (s, r) in enumerate(zip(sets, root))}


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "ASKED", 300)  # several blocks even for these few texts
    monkeypatch.setattr(near_dedup, "OTHERS", 500)
    draw, texts = random.Random(4), odd_texts()
    family = prose(7, 90).split(" ")
    for _ in range(60):  # drifting copies: neighbours are alike, distant ones are not
        family[draw.randrange(len(family))] = f"edit{draw.randrange(10**6)}"
        texts.append(" ".join(family))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.near_duplicates(corpus(spark, texts)).collect()}
    assert got == brute_components(texts)
    assert near_dedup.near_duplicates(corpus(spark, [])).count() == 0


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(50)] + [(100, 101), (None, 3)], "a bigint, b bigint")
    assert {r.node: r.root for r in connected(chain).collect()} == {**{i: 0 for i in range(51)}, 100: 100, 101: 100}


def test_mix_meets_the_targets(spark):
    draw = random.Random(2)
    rows = [(i, draw.choice(["a", "b", "c", "c", "c", None]), draw.randrange(1, 60)) for i in range(3000)] + [(3000, "a", 0), (3001, "b", None)]
    got = mixing.mix(spark.createDataFrame(rows, "doc_id bigint, source string, size bigint")).collect()
    total, taken = sum(r[2] or 0 for r in rows), Counter()
    for row in got:
        taken[row.source] += row.times * row["size"]
        assert 0 <= row.times <= 3
    assert len(got) == len(rows) and abs(sum(r.target for r in {r.source: r for r in got}.values()) - total) < 1
    assert all(abs(taken[r.source] - r.target) <= 120 for r in got)
    empty = spark.createDataFrame([], "doc_id bigint, source string, size bigint")
    assert mixing.mix(empty).count() == 0


def test_mix_counts_documents_that_share_id_source_and_size(spark):
    rows = [(1, "a", "one two"), (1, "a", "three four"), (2, "a", "five")]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string")
    got = mixing.mix(docs.select("doc_id", "source", mixing.n_words("text").alias("size"))).collect()
    assert len(got) == 3 and {r.source_size for r in got} == {5}
    assert Counter(map(tuple, corpus_pipeline.mix_sources(spark, docs, "").collect())) == Counter(rows)


def test_shards_move_only_into_the_new_region(spark):
    rows = spark.range(20_000).withColumnRenamed("id", "doc_id")
    tree = sharding.even_tree(6)
    grown = {**tree, "new": {"rack": {"shard": (6, 2.0)}}}
    placed = sharding.shard(sharding.shard(rows, tree), grown, column="later").groupBy("shard", "later").count().collect()
    assert all(r.later in (r.shard, 6) for r in placed)
    sizes = Counter()
    for r in placed:
        sizes[r.later] += r["count"]
    assert all(abs(sizes[s] - 20_000 * (2 if s == 6 else 1) / 8) < 250 for s in range(7))


def test_near_duplicates_go_text_by_text_where_ids_recur(spark):
    one, two, three = prose(1, 60), prose(2, 60), prose(3, 60)
    rows = [(7, one), (7, one), (5, two), (9, two), (9, three), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert Counter(map(tuple, left.collect())) == Counter([(7, one), (5, two), (9, three), (4, None)])


def test_pipeline_keeps_document_columns_and_clean_documents(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, small), "stage")
        assert docs.columns == columns and docs.count() > before / 2
    result = corpus_pipeline.STAGES[-1][1](spark, docs, small)
    assert result.count() == docs.count() and {"doc_id", "ids"} <= set(result.columns)
