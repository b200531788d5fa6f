"""The corpus pipeline keeps clean documents and drops what its stages name."""

import os
import random

import corpus_pipeline
from tradewind.llm.text import read_documents
from tradewind.session import ensure_checkpoint_dir


def test_stages_pass_documents_on(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = read_documents(spark, folder)
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns, name
        counts.append(docs.count())
    assert counts[0] >= counts[1] >= counts[2] >= counts[3] > 0 and counts[4] > 0
    assert corpus_pipeline.run(spark, folder).count() == counts[4]


def test_only_the_judged_row_goes(spark, data_root):
    """Ids are missing or repeated; the texts are made up for the test."""
    folder, rng = os.path.join(data_root, "sf0.001"), random.Random(2)
    clean = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(80)) for _ in range(5)]
    rows = [(1, clean[0]), (None, clean[0]), (None, clean[1]), (None, clean[2]), (None, "too short"),
            (7, clean[3]), (7, "short as well"), (7, clean[4]), (7, clean[4])]
    docs = spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id long, text string, source string")
    good = corpus_pipeline.keep_good_documents(spark, docs, folder)
    assert good.count() == 7
    left = corpus_pipeline.keep_one_of_each(spark, good, folder)
    assert sorted((r["doc_id"] or 0, r["text"]) for r in left.collect()) == sorted(
        [(1, clean[0]), (0, clean[1]), (0, clean[2]), (7, clean[3]), (7, clean[4])])


def test_every_stage_takes_odd_rows_and_empty_tables(spark, data_root):
    """The texts are made up; the extra columns have names that a stage might use for itself."""
    folder, rng = os.path.join(data_root, "sf0.001"), random.Random(4)
    clean = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(80)) for _ in range(6)]
    rows = [(1, clean[0], "a"), (2, clean[1], None), (None, clean[2], ""), (3, None, "a"), (None, None, None), (4, "", "b"),
            (4, "", "b"), (5, " \n ", "b"), (6, clean[3], "b"), (6, clean[3], "b"), (7, clean[4] * 200, "b")]
    extra = ["key", "document", "times", "_copy", "_row", "_times", "_id", "_rejected", "keep", "kept"]
    schema = "doc_id long, text string, source string, " + ", ".join(f"{name} int" for name in extra)
    docs = spark.createDataFrame([(*row, *range(len(extra))) for row in rows], schema)
    texts = {}
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0, name
        found = stage(spark, docs, folder)
        if name == "token_files":
            assert found.count() == len(rows)
            continue
        assert found.columns == docs.columns, name
        kept = found.collect()
        assert all(tuple(r)[3:] == tuple(range(len(extra))) for r in kept), name
        texts[name] = [r["text"] for r in kept]
    assert set(clean[:4]) <= set(texts["quality_rules"]) and not {None, "", " \n "} & set(texts["quality_rules"])
    assert sorted(t for t in texts["near_duplicates"] if t in clean) == sorted(clean[:4])
    assert len(texts["decontamination"]) == len(rows)


def test_stages_leave_no_texts_on_disk(spark, data_root):
    """Of its intermediate tables a stage leaves one list of keys. The texts are made up for the test."""
    folder, rng = os.path.join(data_root, "sf0.001"), random.Random(6)
    texts = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(400)) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, f"s{i % 2}") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    scratch = ensure_checkpoint_dir(spark)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = set(os.listdir(scratch))
        assert stage(spark, docs, folder).count() > 0, name
        left = set(os.listdir(scratch)) - before
        assert len(left) == 1, (name, left)
        files = [os.path.join(scratch, *left, f) for f in os.listdir(os.path.join(scratch, *left))]
        assert sum(map(os.path.getsize, files)) < sum(map(len, texts)) / 20, name


def test_first_of_each_group_stays(spark, data_root):
    """Copies, near copies and repeated rows in any order; the texts are made up for the test."""
    folder, rng = os.path.join(data_root, "sf0.001"), random.Random(8)
    a, b, c = (" ".join(f"w{rng.randrange(10**6)}" for _ in range(100)) for _ in range(3))
    rows = [(9, a, "s"), (4, a + " more", "s"), (None, a, "s"), (4, a + " more", "t"), (4, a + " more", "s"), (3, b, "s"),
            (3, b, "s"), (None, c, None), (None, c, None), (5, None, "s"), (5, None, "t"), (5, "", "s"), (6, "", "s"), (6, "", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    left = corpus_pipeline.keep_one_of_each(spark, docs, folder).collect()
    assert sorted(((r["doc_id"], r["text"]) for r in left), key=str) == sorted(
        [(4, a + " more"), (3, b), (None, c), (5, None), (5, ""), (6, "")], key=str)
