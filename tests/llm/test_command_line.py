import pyarrow.parquet as pq

from hiremill.llm.__main__ import main


def test_saves_named_query_result(spark, data_root, tmp_path):
    input_dir = data_root / "sf0.001"
    main(
        [
            "sharded_documents",
            "--data",
            str(input_dir),
            "--save",
            str(tmp_path / "shards"),
        ]
    )
    assert len(pq.read_table(tmp_path / "shards")) == len(
        pq.read_table(input_dir / "documents.parquet")
    )
