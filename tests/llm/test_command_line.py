from tests.llm.corpus import load_docs
from uptake.llm.__main__ import main


def test_runs_job_by_name_and_writes_parquet(spark, tiny_dir, tmp_path):
    main(["token_checksums", "--data", tiny_dir, "--result", str(tmp_path)])
    assert spark.read.parquet(str(tmp_path)).count() == len(load_docs(tiny_dir))
