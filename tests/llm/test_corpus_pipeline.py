import corpus_pipeline
import pyarrow.parquet as pq


def test_stages_hold_few_texts_while_they_write(spark, scratch, monkeypatch):
    # 50 MB of made-up text in one partition.
    text = "concat_ws(' ', transform(sequence(1, 1600), i -> sha2(concat(id, '-', i), 256))) as text"
    spark.range(0, 480, 1, 1).selectExpr("id as doc_id", text).write.parquet(f"{scratch}/documents.parquet")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("all", lambda spark, docs, tables_dir: docs.coalesce(1))])
    out = corpus_pipeline.run(spark, scratch)
    files = [pq.ParquetFile(f.removeprefix("file://")).metadata for f in out.inputFiles()]
    assert out.count() == 480
    assert all(m.row_group(i).total_byte_size < 32 << 20 for m in files for i in range(m.num_row_groups))
