"""The corpus pipeline on rows that share an id or have none."""

import random

import corpus_pipeline

WORDS = ("the of and to in that with was for on as his they at be this from have or by one had not but what all were when we there can an "
         "your which their said if do will each about how up out them then she many some so these would other into has more her two").split()


def test_each_row_is_judged_on_its_own(spark, scratch_dir):
    # made-up texts; each long one has other words in another order
    rng = random.Random(4)
    texts = [". ".join(" ".join(rng.sample(WORDS, 12)).capitalize() for _ in range(12)) + "." for _ in range(40)]
    rows = [(k, t) for k, t in enumerate(texts)]
    rows += [(1, texts[1]), (None, texts[2]), (None, "short"), (3, "short"), (None, "A b."), (50, texts[4])]
    rows += [(None, t) for t in [". ".join(" ".join(rng.sample(WORDS, 12)).capitalize() for _ in range(12)) + "."] * 2]
    docs = spark.createDataFrame([(k, t, "en", "web", len(t)) for k, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")

    docs, left = spark.read.parquet(f"{scratch_dir}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch_dir)
        left.append(sorted((r.doc_id is None, r.doc_id or 0, r.text) for r in docs.collect()))
    assert left[0] == left[1] == sorted((k is None, k or 0, t) for k, t in rows if len(t) > 9)
    assert left[2] == left[3] == sorted([*((False, k, t) for k, t in enumerate(texts)), (True, 0, rows[-1][1])])
    packed = corpus_pipeline.run(spark, scratch_dir)
    assert packed.where("start = 0").count() == 41
