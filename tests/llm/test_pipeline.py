import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_whole_pipeline_over_odd_rows(spark, small_dir, tmp_path):
    stored = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    prose = stored.where("length(text) > 1500").orderBy("doc_id").first()
    ids = [900_001, 900_002, 900_003, 900_004]
    odd = spark.createDataFrame(  # made up for the test
        [(ids[0], None, None, None, None), (ids[1], "", "en", "src1", 0),
         (ids[2], prose.text[:700] + " " * 2_000_000 + prose.text[700:], "en", "src1", None),
         (ids[3], prose.text.replace(" ", "  "), "en", "src1", 1)], stored.schema)
    docs = stored.union(stored.where(F.col("doc_id") == prose.doc_id)).union(odd).selectExpr(
        "*", "'x' as spans", "1 as doc", "2 as n_words", "3 as Kept_words", "4 as n_removed", "5 as _text")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.read.parquet(os.path.join(small_dir, "labels.parquet")).write.parquet(str(tmp_path / "labels.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    found = {x.doc_id for x in packed}
    assert len(found) > 0.5 * stored.count() and not found & set(ids[:2])
    assert len(found & {prose.doc_id, *ids[2:]}) == 1  # copies of one text, and a row loaded twice
    pieces = [(x.doc_id, x.piece) for x in packed]
    assert len(pieces) == len(set(pieces))


def test_cut_passages_keep_the_other_columns(spark, tmp_path):
    passage = " ".join("w%d" % k for k in range(20))
    docs = spark.createDataFrame([(1, passage, 7, "a", 3), (2, "new " + passage, 8, "b", 4), (3, None, 9, None, None)],
                                 "doc_id long, text string, n_words int, spans string, doc int")
    cut = corpus_pipeline.cut_repeated_passages(spark, docs, str(tmp_path))
    assert cut.columns == docs.columns
    assert sorted(tuple(x) for x in cut.collect()) == [
        (1, passage, 7, "a", 3), (2, "new", 8, "b", 4), (3, None, 9, None, None)]
