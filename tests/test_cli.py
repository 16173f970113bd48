"""The command-line runner: batch jobs to new folders, streaming jobs run once."""

from fleetscope import jobs
from fleetscope.plans import tables


def test_list_names_every_job(capsys):
    jobs.main(["list"])
    assert capsys.readouterr().out.split() == sorted(jobs.JOBS)


def test_run_writes_a_new_folder(spark, scratch, data_dir):
    source = f"{data_dir}/sf0.001"
    jobs.run(spark, "top_images", source, f"{scratch}/top")
    assert spark.read.parquet(f"{scratch}/top").count() == jobs.JOBS["top_images"](spark, source).count()


def test_stream_once_equals_batch_table(spark, scratch, data_dir):
    source = f"{data_dir}/sf0.001"
    spark.read.parquet(f"{source}/container_snapshots.parquet").write.parquet(f"{scratch}/landing/b=0")
    q = jobs.run_stream(spark, "container_table", f"{scratch}/landing/b=*", f"{scratch}/t", f"{scratch}/cp", once=True)
    q.awaitTermination()
    cols = ["macaddress", "id", "image", "state", "observed_at"]
    got = tables.read_table(spark, tables.CONTAINER_TABLE, f"{scratch}/t").select(*cols)
    want = tables.container_table(spark, source).select(*cols)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_explain_prints_pruned_scan(spark, data_dir, capsys):
    jobs.main(["explain", "hosts_per_image", "--source", f"{data_dir}/sf0.001"])
    out = capsys.readouterr().out
    assert "Physical Plan" in out and "ReadSchema: struct<key:string,value:string>" in out
